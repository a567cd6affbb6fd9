-- uses: choices_by_level
SELECT level, ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo,
       row_number() OVER (PARTITION BY level, ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo
                          ORDER BY votes DESC NULLS LAST, nr_votavel)::INT AS list_order,
       nr_votavel, votes, share
FROM (
    SELECT *, min(cd_cargo) OVER (PARTITION BY level, ano, turno, sg_uf, cd_municipio) AS main_office
    FROM choices_by_level)
WHERE vote_class = 'candidato'
  AND (level = 'zone' AND cd_cargo IN (1, 3, 5) OR level = 'municipality' AND cd_cargo = main_office)
QUALIFY list_order <= if(level = 'zone', 1, 3)
