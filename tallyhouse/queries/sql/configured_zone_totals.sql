-- uses: offices
SELECT *, coalesce(qt_votos_validos, qt_votos_nominais::BIGINT + coalesce(qt_votos_legenda, 0)) AS valid_votes
FROM zone_totals JOIN offices USING (ano, cd_cargo)
