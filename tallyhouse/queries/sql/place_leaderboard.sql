-- uses: choices_by_level
SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao, cd_cargo, vote_class, nr_votavel,
       votes, share, position
FROM choices_by_level WHERE level = 'place' AND (cd_cargo IN (1, 3, 5) OR NOT valid OR position <= 10)
