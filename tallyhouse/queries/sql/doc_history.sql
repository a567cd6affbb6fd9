-- uses: party_history, published_turnout_history, offices
SELECT 'historico/' || sg_uf || '-' || cd_municipio || '.json' AS path, sg_uf, cd_municipio,
       coalesce(parties, []) AS partidos, coalesce(participation, []) AS comparecimento
FROM (
    SELECT sg_uf, cd_municipio,
           list({'ano': ano, 'turno': turno, 'cargo': cd_cargo, 'nome_cargo': office_name, 'partido': party,
                 'votos': votes, 'pct': printf('%.2f', share)::DOUBLE}
                ORDER BY ano, turno, cd_cargo, votes DESC NULLS LAST, party NULLS LAST)
               FILTER (cd_cargo IN (1, 3, 5)) AS parties
    FROM party_history JOIN offices USING (ano, cd_cargo) GROUP BY ALL)
FULL JOIN (
    SELECT sg_uf, cd_municipio,
           list(struct_concat({'ano': ano, 'turno': turno, 'cargo': cd_cargo, 'nome_cargo': office_name}, counts)
                ORDER BY ano, turno, cd_cargo) AS participation
    FROM published_turnout_history JOIN offices USING (ano, cd_cargo) GROUP BY ALL
) USING (sg_uf, cd_municipio)
