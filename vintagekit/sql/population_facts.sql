-- Conformed population rows of every batch (repeats kept).
SELECT batch_id, source_file, source_row_number, c03 AS cma_dguid, c02 AS cma_name,
       CASE WHEN strpos(c02, ', ') > 0 THEN regexp_extract(c02, '.*, (.*)$', 1) ELSE c02 END AS province_name,
       CAST(round(CAST(c01 AS DECIMAL(38,18)), 0) AS INTEGER) AS ref_year,
       CAST(round(CAST(c12 AS DECIMAL(38,18)), 0) AS BIGINT) AS population,
       c06 AS unit,
       sha256(c02 || '|' || c03 || '|' || c01 || '|' || c12 || '|' || c06) AS record_hash
FROM source_rows
WHERE table_id = '71-10-0930-01' AND starts_with(c03, '2021S0503')
  AND c04 = 'Total - gender' AND c05 = 'All ages'
  AND regexp_full_match(c01, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(c12, '[+-]?[0-9]+(\.[0-9]+)?')
