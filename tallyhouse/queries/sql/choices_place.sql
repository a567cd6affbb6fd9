-- uses: choices_by_level, place_labels, place_sites
SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao, cd_cargo, vote_class, nr_votavel,
       votes, share, position, place_name, address, neighbourhood, latitude, longitude
FROM choices_by_level
LEFT JOIN place_labels USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao)
LEFT JOIN place_sites USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao)
WHERE level = 'place'
