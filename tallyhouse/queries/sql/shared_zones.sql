-- uses: configured_zone_totals
SELECT *, count(*) OVER (PARTITION BY ano, turno, layer, sg_uf, nr_zona) - 1 AS other_municipalities
FROM (SELECT DISTINCT ano, turno, layer, sg_uf, cd_municipio, nr_zona FROM configured_zone_totals WHERE sg_uf != 'ZZ')
