-- uses: configured_zone_totals
SELECT * EXCLUDE (votes_per_voter),
       100e0 * turnout / nullif(eligible, 0) AS turnout_rate,
       100e0 * abstentions / nullif(eligible, 0) AS abstention_rate,
       100e0 * blank / nullif(turnout * votes_per_voter, 0) AS blank_rate,
       100e0 * void / nullif(turnout * votes_per_voter, 0) AS void_rate
FROM (
    SELECT CASE grouping(sg_uf, cd_municipio, nr_zona)
               WHEN 0 THEN 'zone' WHEN 1 THEN 'municipality' WHEN 3 THEN 'state' ELSE 'nation' END AS level,
           ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo,
           sum(qt_aptos)::BIGINT AS eligible, sum(qt_comparecimento)::BIGINT AS turnout,
           sum(qt_abstencoes)::BIGINT AS abstentions, sum(valid_votes)::BIGINT AS valid_votes,
           sum(qt_votos_brancos)::BIGINT AS blank, sum(qt_votos_nulos)::BIGINT AS void, votes_per_voter
    FROM configured_zone_totals
    GROUP BY ano, turno, cd_cargo, votes_per_voter, ROLLUP (sg_uf, cd_municipio, nr_zona))
WHERE level != 'nation' OR (cd_cargo = 1 AND eligible != 0)
