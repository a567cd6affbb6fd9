-- uses: published_turnout, results_municipality, results_zone, party_results, shared_zones, map_codes, offices
SELECT ano || '/' || turno || '/municipios/' || sg_uf || '/' || layer || '.json' AS path,
       cd_municipio, nr_zona, cd_cargo, cd_ibge, other_municipalities AS outros_municipios, comparecimento,
       coalesce(if(cd_cargo IN (1, 3, 5), people, parties), []) AS votos,
       if(cd_cargo IN (1, 3, 5), NULL, coalesce(people, [])) AS candidatos
FROM (SELECT *, concat(nr_zona) AS zone_text FROM published_turnout)
JOIN offices USING (ano, cd_cargo)
JOIN map_codes USING (sg_uf, cd_municipio)
LEFT JOIN shared_zones USING (ano, turno, layer, sg_uf, cd_municipio, nr_zona)
LEFT JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, concat(nr_zona) AS zone_text, cd_cargo,
           list({'chave': nr_candidato::VARCHAR, 'votos': votes, 'pct': printf('%.2f', share)::DOUBLE}
                ORDER BY votes DESC NULLS LAST, nr_candidato) AS people
    FROM (FROM results_zone UNION ALL BY NAME FROM results_municipality)
    WHERE cd_cargo IN (1, 3, 5) OR position <= 10 GROUP BY ALL
) USING (ano, turno, sg_uf, cd_municipio, zone_text, cd_cargo)
LEFT JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, concat(nr_zona) AS zone_text, cd_cargo,
           list({'chave': sg_partido, 'votos': votes, 'pct': printf('%.2f', share)::DOUBLE}
                ORDER BY votes DESC NULLS LAST, sg_partido NULLS LAST) AS parties
    FROM party_results GROUP BY ALL
) USING (ano, turno, sg_uf, cd_municipio, zone_text, cd_cargo)
