-- uses: classified_section_votes, turnout_history, offices
SELECT sums.*,
       100e0 * votes / nullif(sum(votes) OVER (PARTITION BY ano, turno, sg_uf, cd_municipio, cd_cargo), 0) AS share,
       turnout_rate
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, party, sum(qt_votos)::BIGINT AS votes
    FROM classified_section_votes SEMI JOIN offices USING (ano, cd_cargo)
    WHERE vote_class IN ('candidato', 'legenda') GROUP BY ALL) AS sums
LEFT JOIN turnout_history USING (ano, turno, sg_uf, cd_municipio, cd_cargo)
