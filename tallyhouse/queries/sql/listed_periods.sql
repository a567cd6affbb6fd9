-- uses: manifests
SELECT DISTINCT release_id, (listed -> 'ano')::INT AS ano, unnest((listed -> 'turnos')::INT[]) AS turno
FROM (SELECT release_id, unnest(json_extract(manifest, '$.periodos[*]')) AS listed FROM manifests)
