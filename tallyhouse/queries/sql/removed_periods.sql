-- uses: listed_periods, results_state
SELECT release_id, coalesce(lost, []) AS removed, lost IS NOT NULL AS blocked
FROM (SELECT DISTINCT release_id FROM release_files)
LEFT JOIN (
    SELECT release_id, list_sort(list(ano || '/' || turno)) AS lost
    FROM listed_periods ANTI JOIN results_state USING (ano, turno) GROUP BY ALL
) USING (release_id)
