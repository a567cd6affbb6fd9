-- uses: results_national
SELECT ano, turno,
       CASE WHEN ranked[1].status = 'ELEITO' THEN 'elected'
            WHEN ranked[1].status = '2º TURNO' AND ranked[2].status = '2º TURNO' THEN 'runoff'
            ELSE 'leading' END AS outcome,
       ranked[1].number AS leader_number, ranked[1].share AS leader_share,
       ranked[2].number AS runner_up_number, ranked[2].share AS runner_up_share
FROM (
    SELECT ano, turno, list({'number': nr_candidato, 'share': share, 'status': ds_sit_tot_turno}
                            ORDER BY votes DESC NULLS LAST, nr_candidato, sq_candidato) AS ranked
    FROM results_national GROUP BY ALL)
