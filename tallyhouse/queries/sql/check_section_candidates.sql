WITH untallied AS (
    SELECT ano, turno, cd_cargo, nr_votavel, sq_candidato, min(nm_votavel) AS nm_votavel, sum(qt_votos)::BIGINT AS votes
    FROM section_votes ANTI JOIN candidate_votes USING (ano, turno, sq_candidato)
    WHERE sq_candidato IS NOT NULL GROUP BY ALL)
SELECT 'candidate_untallied' AS rule, * FROM untallied
UNION ALL
SELECT 'candidate_unknown', * FROM untallied ANTI JOIN candidates USING (ano, sq_candidato)
