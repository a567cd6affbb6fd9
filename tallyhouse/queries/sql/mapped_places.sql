-- uses: place_directory
SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao,
       coalesce(neighbourhood, 'Sem bairro') AS neighbourhood, latitude, longitude
FROM place_directory WHERE latitude IS NOT NULL AND longitude IS NOT NULL
