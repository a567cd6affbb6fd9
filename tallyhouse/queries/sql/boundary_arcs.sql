-- uses: arc_uses, arc_vertices
SELECT url, arc, if(users = 1, 'outline', 'border') AS kind, states, points
FROM (
    SELECT url, arc, count(*) AS users, list_sort(list(DISTINCT coalesce(sg_uf, ''))) AS states
    FROM arc_uses GROUP BY ALL)
JOIN (
    SELECT url, arc, list([longitude, latitude] ORDER BY vertex) AS points FROM arc_vertices GROUP BY ALL
) USING (url, arc)
WHERE users = 1 OR len(states) > 1
