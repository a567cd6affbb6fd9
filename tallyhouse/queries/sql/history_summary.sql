-- uses: party_history, turnout_history
WITH leaders AS (
    FROM party_history
    QUALIFY row_number() OVER (PARTITION BY ano, turno, sg_uf, cd_municipio, cd_cargo
                               ORDER BY votes DESC NULLS LAST, party NULLS LAST) = 1)
SELECT *
FROM (SELECT sg_uf, cd_municipio FROM party_history UNION SELECT sg_uf, cd_municipio FROM turnout_history)
LEFT JOIN (
    SELECT sg_uf, cd_municipio, ano, turno, party AS president_party, share AS president_share
    FROM leaders WHERE cd_cargo = 1
    QUALIFY row_number() OVER (PARTITION BY sg_uf, cd_municipio ORDER BY ano DESC, turno DESC) = 1
) USING (sg_uf, cd_municipio)
LEFT JOIN (
    SELECT sg_uf, cd_municipio, min(party) AS governor_party
    FROM leaders WHERE cd_cargo = 3 AND turno = 1
    GROUP BY ALL HAVING count(*) >= 2 AND count(party) = count(*) AND count(DISTINCT party) = 1
) USING (sg_uf, cd_municipio)
LEFT JOIN (
    SELECT sg_uf, cd_municipio, min(turnout_rate) AS lowest_turnout, max(turnout_rate) AS highest_turnout
    FROM turnout_history WHERE headline GROUP BY ALL HAVING count(turnout_rate) >= 2
) USING (sg_uf, cd_municipio)
