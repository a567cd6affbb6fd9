-- uses: area_winners, map_codes
SELECT ano || '/' || turno || '/mapa/' || layer || '.json' AS path,
       CASE WHEN level = 'municipality' THEN 'municipios' WHEN sg_uf = 'ZZ' THEN 'exterior' ELSE 'ufs' END AS block,
       if(level = 'municipality', cd_ibge::VARCHAR, sg_uf) AS area,
       CASE WHEN tie THEN NULL WHEN cd_cargo = 1 THEN winner_number::VARCHAR
            WHEN cd_cargo IN (3, 5) THEN sg_uf || '-' || winner_number ELSE coalesce(acronym, (
                SELECT min(sg_partido) FROM party_votes AS p
                WHERE winner_number IS NULL AND p.nr_partido IS NULL AND p.ano = w.ano AND p.turno = w.turno
                  AND p.sg_uf = w.sg_uf AND p.cd_cargo = w.cd_cargo
                  AND (w.level = 'state' OR p.cd_municipio = w.cd_municipio)), '') END AS winner_key,
       share, abstention_rate,
       row_number() OVER (PARTITION BY ano, turno, layer ORDER BY level, sg_uf = 'ZZ', sg_uf, cd_municipio, cd_cargo)
           AS visit
FROM area_winners AS w
LEFT JOIN map_codes USING (sg_uf, cd_municipio)
LEFT JOIN (
    SELECT ano, turno, nr_partido AS winner_number, min(sg_partido) AS acronym FROM party_votes GROUP BY ALL
) USING (ano, turno, winner_number)
WHERE area IS NOT NULL
