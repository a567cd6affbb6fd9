-- uses: place_sites, turnout_section, offices
SELECT * EXCLUDE (listed), coalesce(listed, []) AS sections
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao,
           min(nm_local_votacao) FILTER (nr_local_votacao IS NOT NULL) AS place_name,
           min(ds_local_votacao_endereco) FILTER (nr_local_votacao IS NOT NULL) AS address
    FROM section_votes SEMI JOIN offices USING (ano, cd_cargo) GROUP BY ALL)
LEFT JOIN place_sites USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao)
LEFT JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao,
           list(DISTINCT nr_secao ORDER BY nr_secao) AS listed
    FROM turnout_section GROUP BY ALL
) USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao)
