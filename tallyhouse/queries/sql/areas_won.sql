-- uses: area_winners, map_codes
SELECT *, rank() OVER (PARTITION BY ano, turno, layer, scope ORDER BY municipalities DESC)::INT AS position
FROM (
    SELECT ano, turno, layer, if(cd_cargo = 1, 'BR', sg_uf) AS scope, winner_number,
           count(DISTINCT (sg_uf, cd_municipio)) AS municipalities
    FROM area_winners JOIN map_codes USING (sg_uf, cd_municipio)
    WHERE NOT tie GROUP BY ALL)
