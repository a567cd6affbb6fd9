-- uses: counted_candidate_votes, configured_zone_totals
SELECT *, 100e0 * votes / nullif(valid_votes, 0) AS share,
       rank() OVER (PARTITION BY ano, turno ORDER BY votes DESC NULLS LAST)::INT AS position
FROM (
    SELECT ano, turno, sq_candidato, min(nr_candidato) AS nr_candidato,
           min(nm_candidato) AS nm_candidato, min(nm_urna_candidato) AS nm_urna_candidato,
           min(nr_partido) AS nr_partido, min(sg_partido) AS sg_partido, min(sg_federacao) AS sg_federacao,
           min(ds_sit_tot_turno) AS ds_sit_tot_turno, sum(counted)::BIGINT AS votes
    FROM counted_candidate_votes SEMI JOIN configured_zone_totals USING (ano, turno, sg_uf, cd_cargo)
    WHERE cd_cargo = 1 GROUP BY ALL)
JOIN (
    SELECT ano, turno, sum(valid_votes)::BIGINT AS valid_votes
    FROM configured_zone_totals WHERE cd_cargo = 1 GROUP BY ALL
) USING (ano, turno)
