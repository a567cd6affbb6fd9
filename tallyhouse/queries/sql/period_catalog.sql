-- uses: manifests, listed_periods
SELECT release_id, ano, turno,
       row_number() OVER (PARTITION BY release_id ORDER BY ano DESC, turno DESC) = 1 AS is_latest,
       list_sort([path[len(folder) + 4:-6] FOR path IN paths
                  IF regexp_full_match(path, folder || 'uf/[^/]+\.json')]) AS states,
       [layer FOR layer IN ['presidente', 'governador', 'senador', 'deputado-federal', 'deputado-estadual']
        IF list_contains(paths, folder || 'mapa/' || layer || '.json')] AS layers,
       list_sort([path[len(folder) + 12:-6] FOR path IN paths
                  IF regexp_full_match(path, folder || 'municipios/[^/]+/[^/]+\.json')]) AS details
FROM (SELECT *, ano || '/' || turno || '/' AS folder FROM listed_periods)
JOIN (
    SELECT release_id, coalesce(json_keys(manifest, '$.arquivos'), []) AS paths
    FROM manifests WHERE (manifest -> 'schema_versao')::VARCHAR = '2'
) USING (release_id)
