SELECT url, fonte, ano, octet_length(content) AS size_bytes, sha256(content) AS actual_sha256,
       CASE WHEN content IS NULL THEN 'missing' WHEN source_files.sha256 IS NULL THEN 'new'
            WHEN tamanho = size_bytes AND source_files.sha256 = actual_sha256 THEN 'intact' ELSE 'changed' END AS status
FROM source_files
