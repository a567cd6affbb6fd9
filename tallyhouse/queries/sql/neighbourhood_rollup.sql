-- uses: place_participation, mapped_places, majoritarian_counts, place_labels
WITH counts AS (
    FROM majoritarian_counts JOIN mapped_places USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao))
SELECT ano, turno, sg_uf, cd_municipio, neighbourhood, places, latitude, longitude, electorate,
       coalesce(items, []) AS participation, coalesce(numbers, []) AS sections, place_names
FROM (
    SELECT ano, turno, sg_uf, cd_municipio, neighbourhood, count(*) AS places, avg(latitude) AS latitude,
           avg(longitude) AS longitude, sum(electorate)::BIGINT AS electorate,
           string_agg(name, ' · ' ORDER BY name COLLATE pt) AS place_names
    FROM (
        SELECT *, coalesce(place_name, 'Local ' || nr_local_votacao) AS name
        FROM place_participation JOIN place_labels USING (ano, turno, sg_uf, cd_municipio, nr_zona, nr_local_votacao))
    GROUP BY ALL)
LEFT JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, neighbourhood, list(item ORDER BY item) AS items
    FROM (
        SELECT ano, turno, sg_uf, cd_municipio, neighbourhood,
               {'cd_cargo': cd_cargo, 'eligible': sum(eligible)::BIGINT, 'turnout': sum(turnout)::BIGINT,
                'abstentions': sum(abstentions)::BIGINT, 'blank': sum(blank)::BIGINT, 'void': sum(void)::BIGINT} AS item
        FROM counts GROUP BY ano, turno, sg_uf, cd_municipio, neighbourhood, cd_cargo)
    GROUP BY ALL
) USING (ano, turno, sg_uf, cd_municipio, neighbourhood)
LEFT JOIN (
    SELECT ano, turno, sg_uf, cd_municipio, neighbourhood, list(nr_secao ORDER BY nr_secao) AS numbers
    FROM (
        SELECT DISTINCT ano, turno, sg_uf, cd_municipio, neighbourhood, nr_zona, nr_local_votacao, nr_secao
        FROM counts)
    GROUP BY ALL
) USING (ano, turno, sg_uf, cd_municipio, neighbourhood)
