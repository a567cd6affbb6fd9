-- uses: place_sites
SELECT ano, turno, coalesce(COLUMNS(* EXCLUDE (ano, turno)), 0)
FROM (
    SELECT ano, turno, count(DISTINCT (sg_uf, cd_municipio)) AS municipalities,
           count(DISTINCT (sg_uf, cd_municipio, nr_zona)) AS zones
    FROM candidate_votes GROUP BY ALL)
FULL JOIN (
    SELECT ano, turno, count(DISTINCT (sg_uf, cd_municipio, nr_zona, nr_secao)) AS sections,
           count(DISTINCT (sg_uf, cd_municipio, nr_zona, nr_local_votacao))
               FILTER (nr_local_votacao IS NOT NULL) AS places,
           count(DISTINCT (sg_uf, cd_municipio, nr_zona, nr_local_votacao))
               FILTER (nr_local_votacao IS NOT NULL AND latitude + longitude IS NULL) AS places_without_coordinates
    FROM section_votes LEFT JOIN place_sites USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao)
    GROUP BY ALL
) USING (ano, turno)
