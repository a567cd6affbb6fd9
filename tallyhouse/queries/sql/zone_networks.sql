WITH RECURSIVE served AS (
    SELECT DISTINCT ano, turno, sg_uf, cd_municipio, nr_zona FROM zone_totals WHERE sg_uf != 'ZZ'),
reach(ano, turno, sg_uf, origin, cd_municipio) AS (
    SELECT DISTINCT ano, turno, sg_uf, cd_municipio, cd_municipio FROM served
    UNION
    SELECT ano, turno, sg_uf, origin, neighbour.cd_municipio
    FROM reach
    JOIN served USING (ano, turno, sg_uf, cd_municipio)
    JOIN served AS neighbour USING (ano, turno, sg_uf, nr_zona))
SELECT ano, turno, sg_uf, origin AS cd_municipio, min(served.cd_municipio) AS network,
       count(DISTINCT served.cd_municipio) AS municipalities, count(DISTINCT nr_zona) AS zones
FROM reach JOIN served USING (ano, turno, sg_uf, cd_municipio)
GROUP BY ano, turno, sg_uf, origin
