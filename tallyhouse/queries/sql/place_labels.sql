SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao,
       min(nm_local_votacao) AS place_name, min(ds_local_votacao_endereco) AS address
FROM section_votes GROUP BY ALL
