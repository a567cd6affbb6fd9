SELECT *, coalesce(qt_votos_nominais_validos, qt_votos_nominais) AS counted FROM candidate_votes
