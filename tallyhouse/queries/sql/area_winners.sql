-- uses: results_municipality, party_results, state_winners, turnout_levels, offices
SELECT *,
       CASE WHEN share >= 70 THEN 70 WHEN share >= 60 THEN 60 WHEN share >= 50 THEN 50 WHEN share < 50 THEN 0 END
           AS share_band,
       CASE WHEN abstention_rate >= 30 THEN 30 WHEN abstention_rate >= 25 THEN 25 WHEN abstention_rate >= 20 THEN 20
            WHEN abstention_rate >= 15 THEN 15 WHEN abstention_rate < 15 THEN 0 END AS abstention_band
FROM (
    SELECT level, ano, turno, sg_uf, cd_municipio, cd_cargo, layer,
           if(count(*) > 1, NULL, min(number)) AS winner_number, count(*) > 1 AS tie,
           min(share) AS share, min(abstention_rate) AS abstention_rate
    FROM (
        SELECT level, ano, turno, sg_uf, cd_municipio, cd_cargo, number, share, abstention_rate
        FROM (
            SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, nr_candidato AS number, share
            FROM results_municipality WHERE cd_cargo IN (1, 3, 5) AND position = 1
            UNION ALL
            SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, nr_partido, share
            FROM party_results WHERE cd_cargo IN (6, 7, 8) AND position = 1 AND level = 'municipality')
        JOIN (FROM turnout_levels WHERE level = 'municipality') USING (ano, turno, sg_uf, cd_municipio, cd_cargo)
        UNION ALL
        SELECT 'state', ano, turno, sg_uf, NULL, cd_cargo, number, share, abstention_rate FROM state_winners)
    JOIN offices USING (ano, cd_cargo)
    GROUP BY level, ano, turno, sg_uf, cd_municipio, cd_cargo, layer)
