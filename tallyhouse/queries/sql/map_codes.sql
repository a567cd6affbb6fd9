-- uses: municipality_crosswalk
SELECT sg_uf, cd_municipio, min(cd_ibge) AS cd_ibge FROM municipality_crosswalk WHERE cd_ibge IS NOT NULL GROUP BY ALL
