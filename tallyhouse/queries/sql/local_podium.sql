-- uses: classified_section_votes, mapped_places
SELECT * EXCLUDE (nr_votavel, votes), row_number() OVER (race ORDER BY votes DESC, nr_votavel)::INT AS list_order,
       nr_votavel, votes, coalesce(100e0 * votes / nullif(sum(votes) OVER race, 0), 0) AS share
FROM (
    SELECT if(grouping(nr_zona) = 0, 'place', 'neighbourhood') AS level,
           ano, turno, sg_uf, cd_municipio, neighbourhood, nr_zona, nr_local_votacao, cd_cargo, nr_votavel,
           sum(coalesce(qt_votos, 0))::BIGINT AS votes
    FROM classified_section_votes JOIN mapped_places USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao)
    WHERE vote_class = 'candidato' AND cd_cargo IN (1, 3, 5)
    GROUP BY ano, turno, sg_uf, cd_municipio, neighbourhood, cd_cargo, nr_votavel,
             GROUPING SETS ((nr_zona, nr_local_votacao), ()))
WINDOW race AS (PARTITION BY ano, turno, sg_uf, cd_municipio, neighbourhood, nr_zona, nr_local_votacao, cd_cargo)
QUALIFY list_order <= 3
