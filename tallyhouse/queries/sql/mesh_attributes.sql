-- uses: valid_meshes
SELECT url, geometry, cd_ibge, nm_municipio, sg_uf, shape ->> 'type' AS geometry_type,
       CASE shape ->> 'type' WHEN 'Polygon' THEN [(shape -> 'arcs')::INT[][]]
                             WHEN 'MultiPolygon' THEN (shape -> 'arcs')::INT[][][] END AS polygons
FROM (
    SELECT *, (shape ->> '$.properties.codarea')::BIGINT AS cd_ibge
    FROM (SELECT url, unnest(range(len(geometries)))::INT AS geometry, unnest(geometries) AS shape FROM valid_meshes))
LEFT JOIN gazetteer USING (cd_ibge)
