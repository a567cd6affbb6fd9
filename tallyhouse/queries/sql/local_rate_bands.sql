-- uses: majoritarian_counts, mapped_places
WITH located AS (
    FROM majoritarian_counts JOIN mapped_places USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao))
SELECT *,
       CASE WHEN abstention_rate < 15 THEN '< 15%' WHEN abstention_rate < 20 THEN '15–20%'
            WHEN abstention_rate < 25 THEN '20–25%' WHEN abstention_rate < 30 THEN '25–30%'
            WHEN abstention_rate >= 30 THEN '≥ 30%' END AS abstention_band,
       CASE WHEN blank_rate < 2 THEN '< 2%' WHEN blank_rate < 4 THEN '2–4%' WHEN blank_rate < 6 THEN '4–6%'
            WHEN blank_rate < 8 THEN '6–8%' WHEN blank_rate >= 8 THEN '≥ 8%' END AS blank_band,
       CASE WHEN void_rate < 2 THEN '< 2%' WHEN void_rate < 4 THEN '2–4%' WHEN void_rate < 6 THEN '4–6%'
            WHEN void_rate < 8 THEN '6–8%' WHEN void_rate >= 8 THEN '≥ 8%' END AS void_band
FROM (
    SELECT level, ano, turno, sg_uf, cd_municipio, neighbourhood, nr_zona, nr_local_votacao, nr_secao, cd_cargo,
           100e0 * sum(abstentions) / nullif(sum(eligible), 0) AS abstention_rate,
           100e0 * sum(blank) / nullif(sum(turnout), 0) AS blank_rate,
           100e0 * sum(void) / nullif(sum(turnout), 0) AS void_rate
    FROM (
        SELECT 'section' AS level, * EXCLUDE (nr_local_votacao) FROM majoritarian_counts
        UNION ALL BY NAME
        SELECT 'municipality' AS level, * EXCLUDE (nr_zona, nr_local_votacao, nr_secao) FROM majoritarian_counts
        UNION ALL BY NAME
        SELECT 'place' AS level, * EXCLUDE (neighbourhood, nr_secao) FROM located
        UNION ALL BY NAME
        SELECT 'neighbourhood' AS level, * EXCLUDE (nr_zona, nr_local_votacao, nr_secao) FROM located)
    GROUP BY ALL)
