-- uses: results_state, results_municipality, results_zone, turnout_levels
WITH counts AS (
    UNPIVOT (
        SELECT level, ano, turno, sg_uf, cd_municipio, cd_cargo, eligible, turnout, abstentions FROM turnout_levels)
    ON eligible, turnout, abstentions INTO NAME measure VALUE parent)
SELECT rule, ano, turno, sg_uf, cd_municipio, cd_cargo, sq_candidato, coalesce(measure, 'votes') AS measure,
       child, parent, child - parent AS difference
FROM (
    SELECT 'votes_state' AS rule, *
    FROM (
        SELECT ano, turno, sg_uf, cd_cargo, sq_candidato, sum(votes)::BIGINT AS child
        FROM results_municipality GROUP BY ALL)
    NATURAL FULL JOIN (SELECT ano, turno, sg_uf, cd_cargo, sq_candidato, votes AS parent FROM results_state)
    UNION ALL BY NAME
    SELECT 'votes_municipality' AS rule, *
    FROM (
        SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, sq_candidato, sum(votes)::BIGINT AS child
        FROM results_zone GROUP BY ALL)
    NATURAL FULL JOIN (
        SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, sq_candidato, votes AS parent FROM results_municipality)
    UNION ALL BY NAME
    SELECT 'turnout_state' AS rule, *
    FROM (
        SELECT ano, turno, sg_uf, cd_cargo, measure, sum(parent)::BIGINT AS child
        FROM counts WHERE level = 'municipality' GROUP BY ALL)
    NATURAL FULL JOIN (FROM counts WHERE level = 'state')
    UNION ALL BY NAME
    SELECT 'turnout_municipality' AS rule, *
    FROM (
        SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, measure, sum(parent)::BIGINT AS child
        FROM counts WHERE level = 'zone' GROUP BY ALL)
    NATURAL FULL JOIN (FROM counts WHERE level = 'municipality'))
WHERE child IS DISTINCT FROM parent
