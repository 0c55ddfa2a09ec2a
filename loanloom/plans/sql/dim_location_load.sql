-- The states of each of Brazil's five regions.
WITH regions(region, states) AS (
    VALUES ('Norte', 'AC AM AP PA RO RR TO'), ('Nordeste', 'AL BA CE MA PB PE PI RN SE'),
           ('Centro-Oeste', 'DF GO MS MT'), ('Sudeste', 'ES MG RJ SP'), ('Sul', 'PR RS SC')
)
SELECT row_number() OVER (ORDER BY uf) AS location_key, uf,
       coalesce(region, 'Desconhecida') AS region, 'Brasil' AS country
FROM (SELECT DISTINCT uf FROM staged_applications)
LEFT JOIN (SELECT region, unnest(string_split(states, ' ')) AS uf FROM regions) USING (uf)
