-- uses: turnout_section
SELECT *, 100e0 * turnout / nullif(eligible, 0) AS turnout_rate,
       100e0 * abstentions / nullif(eligible, 0) AS abstention_rate,
       row_number() OVER (PARTITION BY ano, turno, sg_uf, cd_municipio ORDER BY cd_cargo) = 1 AS headline
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, cd_cargo, sum(eligible)::BIGINT AS eligible,
           sum(turnout)::BIGINT AS turnout, sum(abstentions)::BIGINT AS abstentions,
           sum(blank)::BIGINT AS blank, sum(void)::BIGINT AS void
    FROM turnout_section GROUP BY ALL)
