-- uses: results_state, published_turnout, offices
SELECT ano || '/' || turno || '/uf/' || sg_uf || '.json' AS path, *
FROM (
    SELECT ano, turno, sg_uf,
           list({'codigo': cd_cargo, 'nome': office_name, 'votos_validos': valid_votes, 'candidatos': ranking}
                ORDER BY cd_cargo) AS cargos
    FROM (
        SELECT ano, turno, sg_uf, cd_cargo, valid_votes,
               list({'numero': nr_candidato, 'nome': nm_urna_candidato, 'partido': sg_partido,
                     'federacao': sg_federacao, 'votos': votes, 'pct': printf('%.2f', share)::DOUBLE,
                     'situacao': ds_sit_tot_turno, 'posicao': position}
                    ORDER BY position, nr_candidato, sq_candidato) AS ranking
        FROM results_state GROUP BY ALL)
    JOIN offices USING (ano, cd_cargo) GROUP BY ALL)
JOIN (
    SELECT ano, turno, sg_uf,
           list(struct_concat({'codigo': cd_cargo, 'nome': office_name}, comparecimento) ORDER BY cd_cargo)
               AS comparecimento
    FROM published_turnout JOIN offices USING (ano, cd_cargo) WHERE level = 'state' GROUP BY ALL
) USING (ano, turno, sg_uf)
