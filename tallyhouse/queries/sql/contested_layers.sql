-- uses: results_state, offices
SELECT ano, turno, layer, cd_cargo IN (6, 7, 8) AS by_party,
       list(DISTINCT cd_cargo ORDER BY cd_cargo) AS offices, list(DISTINCT sg_uf ORDER BY sg_uf) AS states
FROM results_state JOIN offices USING (ano, cd_cargo)
GROUP BY ALL
