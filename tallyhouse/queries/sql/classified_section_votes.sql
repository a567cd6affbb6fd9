SELECT v.*,
       CASE WHEN nr_votavel = 95 THEN 'branco' WHEN nr_votavel = 96 THEN 'nulo' WHEN nr_votavel = 97 THEN 'anulado'
            WHEN v.sq_candidato IS NULL THEN 'legenda' WHEN tallied THEN 'candidato' ELSE 'nulo' END AS vote_class,
       CASE vote_class WHEN 'candidato' THEN candidate_party WHEN 'legenda' THEN list_party END AS party,
       ballot_name
FROM section_votes AS v
LEFT JOIN (
    SELECT ano, turno, sq_candidato, count(*) > 0 AS tallied, min(sg_partido) AS candidate_party,
           min(nm_urna_candidato) AS ballot_name
    FROM candidate_votes GROUP BY ALL
) USING (ano, turno, sq_candidato)
LEFT JOIN (
    SELECT ano, nr_partido AS nr_votavel, min(sg_partido) AS list_party FROM candidate_votes GROUP BY ALL
) USING (ano, nr_votavel)
