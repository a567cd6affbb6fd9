-- uses: mapped_places, majoritarian_counts
SELECT mapped_places.*, coalesce(presidential, greatest(largest, 0), 0) AS electorate,
       coalesce(items, []) AS participation
FROM mapped_places
LEFT JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao, list(item ORDER BY cd_cargo) AS items,
           max(item.eligible) FILTER (cd_cargo = 1) AS presidential, max(item.eligible) AS largest
    FROM (
        SELECT ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao, cd_cargo,
               {'cd_cargo': cd_cargo, 'eligible': sum(eligible)::BIGINT, 'turnout': sum(turnout)::BIGINT,
                'abstentions': sum(abstentions)::BIGINT, 'blank': sum(blank)::BIGINT, 'void': sum(void)::BIGINT} AS item
        FROM majoritarian_counts GROUP BY ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao, cd_cargo)
    GROUP BY ALL
) USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao)
