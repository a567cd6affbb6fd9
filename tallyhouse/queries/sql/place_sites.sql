SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao,
       min(nm_bairro) AS neighbourhood, min(nr_latitude) AS latitude, min(nr_longitude) AS longitude
FROM polling_places GROUP BY ALL
