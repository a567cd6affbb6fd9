-- uses: choices_by_level
SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, nr_votavel,
       coalesce(ballot_name, nm_votavel, 'Nº ' || nr_votavel) AS name, votes, share, position, status
FROM choices_by_level
LEFT JOIN (
    SELECT ano, turno, sg_uf, cd_cargo, nr_candidato AS nr_votavel, min(ds_sit_tot_turno) AS status
    FROM candidate_votes SEMI JOIN zone_totals USING (ano, turno, sg_uf, cd_cargo) GROUP BY ALL
) USING (ano, turno, sg_uf, cd_cargo, nr_votavel)
WHERE level = 'municipality' AND vote_class = 'candidato' AND cd_cargo IN (6, 7, 8)
