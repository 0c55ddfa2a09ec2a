-- Archived records, with the unquoted fields of those that are well formed.
SELECT source_file,
       record_no > min(record_no) OVER (PARTITION BY source_file) AS is_data,
       CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){42}') THEN [
           if(token[1] = '"', replace(token[2:-2], '""', '"'), nullif(token, ''))
           FOR token IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM application_csv
