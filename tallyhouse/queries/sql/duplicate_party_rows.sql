SELECT *, count(*) OVER (
    PARTITION BY ano, turno, sg_uf, cd_municipio, nr_zona, cd_cargo, nr_partido, st_voto_em_transito) AS row_count
FROM party_votes QUALIFY row_count > 1
