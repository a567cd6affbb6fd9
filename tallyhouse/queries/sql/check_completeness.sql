WITH tallied AS (SELECT ano, turno, sg_uf FROM candidate_votes WHERE turno = 1),
totalled AS (SELECT ano, turno, sg_uf FROM zone_totals WHERE turno = 1),
expected_states AS (
    SELECT ano, turno, unnest((SELECT list(DISTINCT sg_uf) FROM gazetteer)) AS sg_uf
    FROM (SELECT ano, turno FROM tallied UNION SELECT ano, turno FROM totalled)),
expected_offices AS (
    FROM (SELECT DISTINCT ano, turno, sg_uf, cd_municipio FROM zone_totals)
    JOIN (
        SELECT DISTINCT ano, turno, sg_uf, cd_cargo FROM zone_totals WHERE cd_cargo IN (1, 3, 5, 6, 7, 8)
    ) USING (ano, turno, sg_uf))
SELECT 'sections_missing' AS rule, *, 'section_votes' AS table_name
FROM expected_offices ANTI JOIN section_votes USING (ano, turno, sg_uf, cd_municipio, cd_cargo)
UNION ALL
SELECT 'sections_missing', *, 'section_totals'
FROM expected_offices ANTI JOIN section_totals USING (ano, turno, sg_uf, cd_municipio, cd_cargo)
UNION ALL
SELECT 'state_missing', *, NULL, NULL, NULL FROM (FROM expected_states EXCEPT (FROM tallied INTERSECT FROM totalled))
