SELECT 'section_balance' AS rule, ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, votes,
       qt_comparecimento::BIGINT AS turnout,
       coalesce(turnout, 0) * if(cd_cargo = 5 AND ano IN (2018, 2026), 2, 1) AS expected
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, sum(qt_votos)::BIGINT AS votes
    FROM section_votes GROUP BY ALL)
FULL JOIN section_totals USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo)
WHERE coalesce(votes, 0) != expected
