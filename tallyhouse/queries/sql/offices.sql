-- The configured years and offices.
SELECT ano, cd_cargo, office_name, layer, if(cd_cargo = 5 AND ano IN (2018, 2026), 2, 1) AS votes_per_voter
FROM (
    SELECT *, unnest([2018, 2022, 2026]) AS ano
    FROM (VALUES (1, 'Presidente', 'presidente'), (3, 'Governador', 'governador'), (5, 'Senador', 'senador'),
                 (6, 'Deputado Federal', 'deputado-federal'), (7, 'Deputado Estadual', 'deputado-estadual'),
                 (8, 'Deputado Distrital', 'deputado-estadual')) AS listed(cd_cargo, office_name, layer))
