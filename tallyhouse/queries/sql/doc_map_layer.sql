-- uses: map_visits
SELECT path, block, area, coalesce(numbered, -1)::INT AS winner_index, winner_key,
       printf('%.0f', share * 100)::BIGINT AS share_x100,
       printf('%.0f', abstention_rate * 100)::BIGINT AS abstention_x100
FROM map_visits
LEFT JOIN (
    SELECT path, winner_key, row_number() OVER (PARTITION BY path ORDER BY min(visit)) - 1 AS numbered
    FROM map_visits WHERE winner_key IS NOT NULL GROUP BY path, winner_key
) USING (path, winner_key)
QUALIFY visit = max(visit) OVER (PARTITION BY path, block, area)
