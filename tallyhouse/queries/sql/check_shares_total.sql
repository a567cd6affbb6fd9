-- uses: results_state, results_national
SELECT 'shares_total' AS rule, ano, turno, sg_uf, cd_cargo, sum(share) AS share_total
FROM (
    SELECT ano, turno, sg_uf, cd_cargo, share FROM results_state WHERE cd_cargo IN (1, 3, 5)
    UNION ALL
    SELECT ano, turno, 'BR', 1, share FROM results_national)
GROUP BY ano, turno, sg_uf, cd_cargo HAVING abs(share_total - 100) > 0.000001
