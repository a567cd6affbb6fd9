-- uses: classified_section_votes, turnout_section, offices
SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, eligible, turnout, coalesce(listed, []) AS choices
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo,
           list({'number': nr_votavel,
                 'name': CASE nr_votavel WHEN 95 THEN 'Brancos' WHEN 96 THEN 'Nulos' WHEN 97 THEN 'Anulados'
                                         ELSE coalesce(name, 'Nº ' || nr_votavel) END,
                 'votes': votes} ORDER BY votes DESC NULLS LAST, nr_votavel) AS listed
    FROM (
        SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, nr_votavel, sum(qt_votos)::BIGINT AS votes,
               min(min(coalesce(ballot_name, nm_votavel)))
                   OVER (PARTITION BY ano, turno, sg_uf, cd_municipio, cd_cargo, nr_votavel) AS name
        FROM classified_section_votes SEMI JOIN offices USING (ano, cd_cargo)
        GROUP BY ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, nr_votavel)
    GROUP BY ALL)
FULL JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo,
           sum(eligible)::BIGINT AS eligible, sum(turnout)::BIGINT AS turnout
    FROM turnout_section GROUP BY ALL
) USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo)
