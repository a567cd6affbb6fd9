-- uses: turnout_section
SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao, nr_secao, cd_cargo,
       coalesce(eligible, 0) AS eligible, coalesce(turnout, 0) AS turnout, coalesce(abstentions, 0) AS abstentions,
       coalesce(blank, 0) AS blank, coalesce(void, 0) AS void
FROM turnout_section WHERE cd_cargo IN (1, 3, 5)
