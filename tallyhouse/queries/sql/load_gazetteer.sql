SELECT (entry ->> 'municipio-id')::BIGINT AS cd_ibge, entry ->> 'municipio-nome' AS nm_municipio,
       entry ->> 'UF-sigla' AS sg_uf
FROM (
    SELECT unnest(json_extract(try_cast(try(decode(content)) AS JSON), '$[*]')) AS entry
    FROM source_files WHERE fonte = 'municipios')
