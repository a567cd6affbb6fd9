-- uses: party_history
WITH first_rounds AS (
    SELECT *, printf('%.2f', share)::DOUBLE AS shown,
           dense_rank() OVER (PARTITION BY sg_uf, cd_municipio, cd_cargo ORDER BY ano DESC) AS recency
    FROM party_history WHERE turno = 1 AND cd_cargo IN (1, 3, 5))
SELECT sg_uf, cd_municipio, cd_cargo, party, earlier.ano AS from_year, later.ano AS to_year,
       earlier.shown AS share_before, later.shown AS share_after, round(later.shown - earlier.shown, 2) AS swing,
       row_number() OVER (PARTITION BY sg_uf, cd_municipio, cd_cargo
                          ORDER BY later.shown DESC, later.votes DESC, party)::INT AS list_order
FROM first_rounds AS later JOIN first_rounds AS earlier USING (sg_uf, cd_municipio, cd_cargo, party)
WHERE later.recency = 1 AND earlier.recency = 2 AND later.share IS NOT NULL AND earlier.share IS NOT NULL
