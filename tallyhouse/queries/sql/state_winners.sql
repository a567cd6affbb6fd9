-- uses: results_state, party_results, turnout_levels
SELECT ano, turno, sg_uf, cd_cargo, sq_candidato, number, votes, 100e0 * votes / nullif(valid_votes, 0) AS share,
       turnout_rate, abstention_rate
FROM (
    SELECT ano, turno, sg_uf, cd_cargo, sq_candidato, nr_candidato AS number, votes
    FROM results_state WHERE cd_cargo IN (1, 3, 5) AND position = 1
    UNION ALL
    SELECT ano, turno, sg_uf, cd_cargo, NULL, nr_partido, sum(votes)::BIGINT
    FROM party_results WHERE cd_cargo IN (6, 7, 8) AND level = 'municipality'
    GROUP BY ano, turno, sg_uf, cd_cargo, nr_partido
    QUALIFY rank() OVER (PARTITION BY ano, turno, sg_uf, cd_cargo ORDER BY sum(votes) DESC NULLS LAST) = 1)
JOIN (FROM turnout_levels WHERE level = 'state') USING (ano, turno, sg_uf, cd_cargo)
