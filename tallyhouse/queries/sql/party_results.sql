-- uses: turnout_levels
SELECT p.*, nominal_votes + list_votes AS votes, valid_votes, 100e0 * votes / nullif(valid_votes, 0) AS share,
       rank() OVER (PARTITION BY p.ano, p.turno, p.sg_uf, p.cd_municipio, p.nr_zona, p.cd_cargo
                    ORDER BY nominal_votes + list_votes DESC NULLS LAST)::INT AS position
FROM (
    SELECT if(grouping(nr_zona) = 0, 'zone', 'municipality') AS level,
           ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo, nr_partido,
           min(sg_partido) AS sg_partido, min(sg_federacao) AS sg_federacao,
           sum(qt_votos_nominais_validos)::BIGINT AS nominal_votes, sum(qt_votos_legenda_validos)::BIGINT AS list_votes
    FROM party_votes GROUP BY ano, turno, sg_uf, cd_municipio, cd_cargo, nr_partido, ROLLUP (nr_zona)) AS p
JOIN turnout_levels AS t
  ON p.level = t.level AND p.ano = t.ano AND p.turno = t.turno AND p.sg_uf = t.sg_uf
 AND p.cd_municipio = t.cd_municipio AND p.cd_cargo = t.cd_cargo AND p.nr_zona IS NOT DISTINCT FROM t.nr_zona
