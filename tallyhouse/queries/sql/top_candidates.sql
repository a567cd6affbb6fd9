-- uses: results_national, results_municipality, results_zone
SELECT level, ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo, sq_candidato, nr_candidato, votes, share, position
FROM (
    SELECT 'zone' AS level, * FROM results_zone WHERE cd_cargo IN (6, 7, 8) AND position <= 10
    UNION ALL BY NAME
    SELECT 'municipality' AS level, * FROM results_municipality WHERE cd_cargo IN (6, 7, 8) AND position <= 10
    UNION ALL BY NAME
    SELECT 'nation' AS level, 1 AS cd_cargo, * FROM results_national WHERE position <= 3)
