-- uses: results_state
SELECT *, count(*) OVER race AS candidate_count, count(*) FILTER (elected) OVER race AS elected_count,
       count(*) FILTER (shown) OVER race AS shown_count
FROM (
    SELECT ano, turno, sg_uf, cd_cargo, sq_candidato, nr_candidato, votes,
           row_number() OVER (PARTITION BY ano, turno, sg_uf, cd_cargo
                              ORDER BY votes DESC NULLS LAST, nr_candidato, sq_candidato)::INT AS list_order,
           coalesce(ds_sit_tot_turno LIKE 'ELEITO%', false) AS elected, elected OR list_order <= 30 AS shown
    FROM results_state WHERE cd_cargo IN (6, 7, 8))
WINDOW race AS (PARTITION BY ano, turno, sg_uf, cd_cargo)
