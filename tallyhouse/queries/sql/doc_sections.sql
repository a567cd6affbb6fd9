-- uses: turnout_section, offices
SELECT ano || '/' || turno || '/secoes/' || sg_uf || '-' || cd_municipio || '.json' AS path, nr_zona, nr_secao,
       coalesce(totals.place, ballots.place) AS nr_local_votacao,
       coalesce(totals.items, []) AS comparecimento, coalesce(ballots.items, []) AS votos
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, min(place) AS place, list(item ORDER BY item) AS items
    FROM (
        SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, min(nr_local_votacao) AS place,
               {'codigo': cd_cargo, 'aptos': sum(eligible)::BIGINT, 'comparecimento': sum(turnout)::BIGINT,
                'abstencoes': sum(abstentions)::BIGINT, 'brancos': sum(blank)::BIGINT,
                'nulos': sum(void)::BIGINT} AS item
        FROM turnout_section GROUP BY ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo)
    GROUP BY ALL) AS totals
FULL JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, min(place) AS place,
           list({'codigo': cd_cargo, 'pares': pairs} ORDER BY cd_cargo) AS items
    FROM (
        SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, min(place) AS place,
               list({'numero': nr_votavel, 'votos': votes} ORDER BY votes DESC NULLS LAST, nr_votavel) AS pairs
        FROM (
            SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, nr_votavel,
                   min(nr_local_votacao) AS place, sum(qt_votos)::BIGINT AS votes
            FROM section_votes SEMI JOIN offices USING (ano, cd_cargo) GROUP BY ALL)
        GROUP BY ALL)
    GROUP BY ALL
) AS ballots USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao)
