SELECT release_id, try_cast(try(decode(content)) AS JSON) AS manifest FROM release_files WHERE path = 'manifest.json'
