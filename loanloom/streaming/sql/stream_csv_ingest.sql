SELECT source_file,
       bool_and(fields IS NOT NULL) AS accepted,
       if(accepted, count(*), 0) AS landed_rows,
       if(accepted, sum(42 - list_count(fields)), 0)::BIGINT AS null_fields,
       if(accepted, coalesce(sum(length(array_to_string(fields, ''))), 0), 0)::BIGINT AS field_characters
FROM {{csv_records}}
WHERE is_data
GROUP BY source_file
