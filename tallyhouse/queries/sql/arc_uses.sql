-- uses: mesh_attributes
SELECT DISTINCT url, geometry, cd_ibge, sg_uf, if(named < 0, -named - 1, named) AS arc
FROM (SELECT *, unnest(flatten(flatten(polygons))) AS named FROM mesh_attributes)
