SELECT count(*) AS band_rows, count(risk_band) AS distinct_bands,
       min(risk_band) AS lowest_band, max(risk_band) AS highest_band,
       list_sort(list(risk_band)) IS NOT DISTINCT FROM ['A', 'B', 'C', 'D', 'E'] AS complete
FROM {{risk_band_analysis}}
