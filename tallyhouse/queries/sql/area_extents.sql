-- uses: arc_uses, arc_vertices
SELECT coalesce(sg_uf, 'BR') AS area,
       min(longitude) AS west, min(latitude) AS south, max(longitude) AS east, max(latitude) AS north
FROM arc_uses JOIN arc_vertices USING (url, arc)
WHERE sg_uf IS NOT NULL GROUP BY ROLLUP (sg_uf) HAVING count(*) > 0
