-- uses: configured_zone_totals
SELECT 'zone_balance' AS rule, ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo, st_voto_em_transito,
       valid_votes + qt_votos_brancos + qt_votos_nulos + coalesce(qt_votos_anulados, 0)
           + coalesce(qt_votos_anulados_subjudice, 0) + coalesce(qt_votos_anulados_apu_sep, 0) AS counted,
       qt_comparecimento::BIGINT * votes_per_voter AS expected
FROM configured_zone_totals WHERE counted IS DISTINCT FROM expected
