-- uses: counted_candidate_votes, configured_zone_totals
SELECT *, 100e0 * votes / nullif(valid_votes, 0) AS share,
       rank() OVER (PARTITION BY ano, turno, sg_uf, cd_municipio, cd_cargo ORDER BY votes DESC NULLS LAST)::INT
           AS position
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, sq_candidato, min(nr_candidato) AS nr_candidato,
           min(nm_urna_candidato) AS nm_urna_candidato, min(nr_partido) AS nr_partido,
           min(sg_partido) AS sg_partido, min(sg_federacao) AS sg_federacao, sum(counted)::BIGINT AS votes
    FROM counted_candidate_votes GROUP BY ALL)
JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, sum(valid_votes)::BIGINT AS valid_votes
    FROM configured_zone_totals GROUP BY ALL
) USING (ano, turno, sg_uf, cd_municipio, cd_cargo)
