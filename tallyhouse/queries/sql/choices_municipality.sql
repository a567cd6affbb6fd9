-- uses: choices_by_level
SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, vote_class, nr_votavel, nm_votavel, party, votes, share, position
FROM choices_by_level WHERE level = 'municipality'
