-- uses: classified_section_votes
SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, nr_votavel, sq_candidato, qt_votos,
       vote_class, party
FROM classified_section_votes
