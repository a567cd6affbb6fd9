-- uses: municipality_crosswalk
SELECT sg_uf, cd_ibge, coalesce(min(gazetteer_name), min(nm_municipio), cd_ibge::VARCHAR) AS name
FROM municipality_crosswalk WHERE no_polygon GROUP BY sg_uf, cd_ibge
