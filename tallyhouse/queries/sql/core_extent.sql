-- uses: mapped_places
SELECT ano, turno, sg_uf, cd_municipio, places, count(*) AS kept,
       min(longitude) AS west, min(latitude) AS south, max(longitude) AS east, max(latitude) AS north
FROM (
    SELECT *
    FROM mapped_places
    JOIN (
        SELECT ano, turno, sg_uf, cd_municipio, count(*) AS places,
               list(latitude ORDER BY latitude)[count(*) // 2 + 1] AS y,
               list(longitude ORDER BY longitude)[count(*) // 2 + 1] AS x
        FROM mapped_places GROUP BY ALL
    ) USING (ano, turno, sg_uf, cd_municipio)
    QUALIFY row_number() OVER (
        PARTITION BY ano, turno, sg_uf, cd_municipio
        ORDER BY sqrt((latitude - y) ^ 2 + (longitude - x) ^ 2), nr_zona, nr_local_votacao) <= ceil(4 * places / 5))
GROUP BY ALL
