-- uses: valid_meshes
SELECT url, arc, vertex,
       sum(delta[1]) OVER so_far * scale[1] + shift[1] AS longitude,
       sum(delta[2]) OVER so_far * scale[2] + shift[2] AS latitude
FROM (
    SELECT url, scale, shift, arc, unnest(range(len(deltas))) AS vertex, unnest(deltas) AS delta
    FROM (
        SELECT url, scale, shift, unnest(range(len(arcs)))::INT AS arc, unnest(arcs) AS deltas
        FROM (
            SELECT url, (mesh -> 'arcs')::DOUBLE[][][] AS arcs, (mesh -> '$.transform.scale')::DOUBLE[] AS scale,
                   (mesh -> '$.transform.translate')::DOUBLE[] AS shift
            FROM valid_meshes)))
WINDOW so_far AS (PARTITION BY url, arc ORDER BY vertex)
