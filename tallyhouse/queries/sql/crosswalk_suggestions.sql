-- uses: municipality_crosswalk
WITH unmatched AS (
    SELECT sg_uf, cd_municipio, nm_municipio,
           regexp_replace(upper(strip_accents(nm_municipio)), '[^A-Z0-9]', '', 'g') AS ours
    FROM municipality_crosswalk WHERE cd_ibge IS NULL),
measured AS (
    SELECT sg_uf, cd_municipio, cd_ibge, gazetteer.nm_municipio AS gazetteer_name,
           regexp_replace(upper(strip_accents(gazetteer_name)), '[^A-Z0-9]', '', 'g') AS theirs,
           levenshtein(ours, theirs) AS edits, greatest(length(ours), length(theirs)) AS longer
    FROM unmatched JOIN gazetteer USING (sg_uf)),
best AS (
    SELECT *, 1 - edits / longer AS similarity,
           row_number() OVER (PARTITION BY sg_uf, cd_municipio ORDER BY edits / longer, cd_ibge) AS place
    FROM measured WHERE longer > 0 AND 5 * edits <= 2 * longer
    QUALIFY place <= 3)
SELECT sg_uf, cd_municipio, coalesce(place, 0)::INT AS list_order, nm_municipio, cd_ibge, gazetteer_name, similarity
FROM unmatched LEFT JOIN best USING (sg_uf, cd_municipio)
