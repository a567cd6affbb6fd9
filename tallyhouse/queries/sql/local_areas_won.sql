-- uses: local_podium
SELECT level, ano, turno, sg_uf, cd_municipio, cd_cargo, nr_votavel, count(*) AS areas_won
FROM local_podium WHERE list_order = 1 GROUP BY ALL
