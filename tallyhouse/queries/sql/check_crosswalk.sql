-- uses: municipality_crosswalk, mesh_attributes
SELECT 'unmatched' AS rule, sg_uf, cd_municipio, cd_ibge, 1::BIGINT AS row_count
FROM municipality_crosswalk WHERE cd_ibge IS NULL
UNION ALL
SELECT 'no_polygon', sg_uf, cd_municipio, cd_ibge, 1
FROM municipality_crosswalk ANTI JOIN mesh_attributes USING (cd_ibge) WHERE cd_ibge IS NOT NULL AND NOT no_polygon
UNION ALL
SELECT 'duplicate_match', NULL, NULL, cd_ibge, count(*)
FROM municipality_crosswalk WHERE cd_ibge IS NOT NULL GROUP BY cd_ibge HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_match', sg_uf, cd_municipio, NULL, count(*)
FROM municipality_crosswalk GROUP BY sg_uf, cd_municipio HAVING count(*) > 1
