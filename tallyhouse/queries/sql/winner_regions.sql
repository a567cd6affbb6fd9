-- uses: area_winners, map_codes, mesh_attributes, arc_uses
WITH RECURSIVE painted AS (
    SELECT ano, turno, sg_uf, cd_municipio, winner_number, cd_ibge
    FROM area_winners JOIN map_codes USING (sg_uf, cd_municipio)
    WHERE cd_cargo = 1 AND NOT tie AND cd_ibge IN (SELECT cd_ibge FROM mesh_attributes)),
touching AS (
    SELECT DISTINCT one.cd_ibge AS code, other.cd_ibge FROM arc_uses AS one JOIN arc_uses AS other USING (url, arc)),
reach(ano, turno, winner_number, origin, code) AS (
    SELECT DISTINCT ano, turno, winner_number, cd_ibge, cd_ibge FROM painted
    UNION
    SELECT ano, turno, winner_number, origin, cd_ibge
    FROM reach JOIN touching USING (code) JOIN painted USING (ano, turno, winner_number, cd_ibge))
SELECT ano, turno, sg_uf, cd_municipio, winner_number, region, region_size
FROM painted
JOIN (
    SELECT ano, turno, winner_number, origin AS cd_ibge, min(cd_municipio) AS region, count(*) AS region_size
    FROM reach JOIN (SELECT * RENAME (cd_ibge AS code) FROM painted) USING (ano, turno, winner_number, code)
    GROUP BY ALL
) USING (ano, turno, winner_number, cd_ibge)
