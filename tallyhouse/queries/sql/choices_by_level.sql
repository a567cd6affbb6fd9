-- uses: classified_section_votes, offices
SELECT *,
       if(valid, 100e0 * votes / nullif(sum(votes) OVER race, 0), NULL) AS share,
       if(valid, rank() OVER (race ORDER BY votes DESC NULLS LAST), NULL)::INT AS position
FROM (
    SELECT CASE grouping(nr_zona, nr_local_votacao, nr_secao)
               WHEN 0 THEN 'section' WHEN 1 THEN 'place' WHEN 3 THEN 'zone' ELSE 'municipality' END AS level,
           ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, nr_local_votacao, cd_cargo, vote_class, nr_votavel,
           min(nm_votavel) AS nm_votavel, min(party) AS party, min(ballot_name) AS ballot_name,
           sum(qt_votos)::BIGINT AS votes, vote_class IN ('candidato', 'legenda') AS valid
    FROM classified_section_votes SEMI JOIN offices USING (ano, cd_cargo)
    GROUP BY ano, turno, sg_uf, cd_municipio, cd_cargo, vote_class, nr_votavel,
             ROLLUP (nr_zona, nr_local_votacao, nr_secao))
WINDOW race AS (
    PARTITION BY level, ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao, nr_secao, cd_cargo, valid)
