-- uses: map_codes
SELECT sg_uf, cd_municipio, min(nm_municipio) AS nm_municipio, cd_ibge, count(*) AS row_count
FROM section_votes LEFT JOIN map_codes USING (sg_uf, cd_municipio)
GROUP BY ALL ORDER BY row_count DESC, sg_uf, cd_municipio LIMIT 1
