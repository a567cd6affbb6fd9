SELECT 'unique_' || table_name AS rule, json_extract_string(key, '$[*]') AS key_values, count(*) AS row_count
FROM (
    SELECT 'candidates' AS table_name, json_array(ano, turno, sq_candidato) AS key FROM candidates
    UNION ALL
    SELECT 'candidate_votes',
           json_array(ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo, sq_candidato, st_voto_em_transito)
    FROM candidate_votes
    UNION ALL
    SELECT 'zone_totals', json_array(ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo, st_voto_em_transito)
    FROM zone_totals
    UNION ALL
    SELECT 'party_votes', json_array(ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo, nr_partido,
                                     tp_agremiacao, sq_coligacao, st_voto_em_transito)
    FROM party_votes
    UNION ALL
    SELECT 'section_votes', json_array(ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo, nr_votavel)
    FROM section_votes
    UNION ALL
    SELECT 'section_totals', json_array(ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, cd_cargo)
    FROM section_totals
    UNION ALL
    SELECT 'polling_places', json_array(ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao) FROM polling_places)
GROUP BY table_name, key HAVING count(*) > 1
