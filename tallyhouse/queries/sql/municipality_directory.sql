-- uses: mesh_attributes, areas_without_polygon
SELECT *, row_number() OVER (PARTITION BY sg_uf ORDER BY lower(strip_accents(name)), cd_ibge)::INT AS list_order,
       contains(lower(strip_accents(name)), 'sao') AS matches
FROM (
    SELECT *
    FROM (
        SELECT sg_uf, cd_ibge, nm_municipio AS name, true AS has_polygon
        FROM gazetteer SEMI JOIN mesh_attributes USING (cd_ibge)
        UNION ALL
        SELECT *, false FROM areas_without_polygon)
    QUALIFY row_number() OVER (PARTITION BY sg_uf, cd_ibge ORDER BY has_polygon DESC) = 1)
