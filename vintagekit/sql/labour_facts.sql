-- Conformed labour-force rows of the seven metrics in every batch (repeats kept).
SELECT batch_id, source_file, source_row_number, c03 AS cma_dguid, c02 AS cma_name,
       CASE WHEN strpos(c02, ', ') > 0 THEN regexp_extract(c02, '.*, (.*)$', 1) ELSE c02 END AS province_name,
       CAST(round(CAST(c01 AS DECIMAL(38,18)), 0) AS INTEGER) AS ref_year,
       c04 AS metric_name,
       CAST(round(CAST(c13 AS DECIMAL(38,18)), 3) AS DECIMAL(18,3)) AS metric_value,
       c07 AS unit,
       sha256(c02 || '|' || c03 || '|' || c01 || '|' || c04 || '|' || c13 || '|' || c07) AS record_hash
FROM source_rows
WHERE table_id = '36-10-0521-01' AND starts_with(c03, '2021S0503')
  AND c05 = 'Total - Gender' AND c06 = '15 years and over'
  AND c04 IN ('Population', 'Labour force', 'Employment', 'Unemployment', 'Unemployment rate',
              'Participation rate', 'Employment rate')
  AND regexp_full_match(c01, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(c13, '[+-]?[0-9]+(\.[0-9]+)?')
