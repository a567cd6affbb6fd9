WITH staged AS (
    SELECT table_name, ano, turno, cd_cargo, COLUMNS('^qt_')
    FROM (
        SELECT 'section_votes' AS table_name, * FROM section_votes
        UNION ALL BY NAME SELECT 'section_totals' AS table_name, * FROM section_totals
        UNION ALL BY NAME SELECT 'candidate_votes' AS table_name, * FROM candidate_votes
        UNION ALL BY NAME SELECT 'zone_totals' AS table_name, * FROM zone_totals
        UNION ALL BY NAME SELECT 'party_votes' AS table_name, * FROM party_votes
        UNION ALL BY NAME SELECT 'polling_places' AS table_name, * FROM polling_places))
SELECT 'office_domain' AS rule, table_name, 'cd_cargo' AS column_name, ano, turno, cd_cargo, count(*) AS row_count
FROM staged WHERE cd_cargo NOT IN (1, 3, 5, 6, 7, 8) GROUP BY table_name, ano, turno, cd_cargo
UNION ALL
SELECT 'non_negative', table_name, column_name, ano, turno, NULL, count(*)
FROM (UNPIVOT staged ON COLUMNS('^qt_') INTO NAME column_name VALUE amount)
WHERE amount < 0 GROUP BY table_name, column_name, ano, turno
