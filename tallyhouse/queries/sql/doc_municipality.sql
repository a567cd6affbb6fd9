-- uses: choices_by_level, published_turnout_history
SELECT ano || '/' || turno || '/foco/' || sg_uf || '-' || cd_municipio || '.json' AS path,
       level, nr_zona, nr_local_votacao, cd_cargo, votaveis, if(level = 'municipality', counts, NULL) AS comparecimento
FROM (
    SELECT level, ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao, cd_cargo,
           list({'tipo': vote_class, 'numero': nr_votavel, 'nome': coalesce(ballot_name, nm_votavel), 'partido': party,
                 'votos': votes, 'pct': printf('%.2f', share)::DOUBLE, 'posicao': position}
                ORDER BY valid DESC, votes DESC NULLS LAST, nr_votavel, vote_class) AS votaveis
    FROM choices_by_level
    WHERE level IN ('municipality', 'zone')
       OR level = 'place' AND (cd_cargo IN (1, 3, 5) OR NOT valid OR position <= 10)
    GROUP BY ALL)
LEFT JOIN published_turnout_history USING (ano, turno, sg_uf, cd_municipio, cd_cargo)
