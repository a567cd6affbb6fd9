SELECT url, mesh, geometries
FROM (
    SELECT url, try_cast(try(decode(content)) AS JSON) AS mesh,
           json_extract(mesh, '$.objects.*.geometries[*]') AS geometries
    FROM source_files WHERE fonte = 'malha')
WHERE (mesh ->> 'type') = 'Topology' AND len(json_keys(mesh, '$.objects')) = 1 AND len(geometries) > 0
  AND len(list_filter(geometries, lambda shape: (shape ->> '$.properties.codarea') IS NULL)) = 0
