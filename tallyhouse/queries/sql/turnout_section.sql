-- uses: offices
SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_secao, nr_local_votacao, cd_cargo, office_name,
       qt_aptos::BIGINT AS eligible, qt_comparecimento::BIGINT AS turnout, qt_abstencoes::BIGINT AS abstentions,
       qt_votos_brancos::BIGINT AS blank, qt_votos_nulos::BIGINT AS void,
       100e0 * turnout / nullif(eligible, 0) AS turnout_rate
FROM section_totals JOIN offices USING (ano, cd_cargo)
