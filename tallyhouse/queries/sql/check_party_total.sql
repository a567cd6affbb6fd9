-- uses: party_results
SELECT 'party_total' AS rule, *
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, sum(votes)::BIGINT AS votes, valid_votes
    FROM party_results WHERE level = 'municipality' GROUP BY ALL)
WHERE votes != valid_votes
