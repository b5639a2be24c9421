-- Business-key uniqueness of the conformed rows of every batch of the raw rows.
WITH pop AS (
  SELECT batch_id, c03 AS a, CAST(round(CAST(c01 AS DECIMAL(38,18)), 0) AS INTEGER) AS y, NULL AS m
  FROM source_rows
  WHERE table_id = '71-10-0930-01' AND starts_with(c03, '2021S0503') AND c04 = 'Total - gender' AND c05 = 'All ages'
    AND regexp_full_match(c01, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(c12, '[+-]?[0-9]+(\.[0-9]+)?')
), lab AS (
  SELECT batch_id, c03 AS a, CAST(round(CAST(c01 AS DECIMAL(38,18)), 0) AS INTEGER) AS y, c04 AS m
  FROM source_rows
  WHERE table_id = '36-10-0521-01' AND starts_with(c03, '2021S0503') AND c05 = 'Total - Gender'
    AND c06 = '15 years and over'
    AND c04 IN ('Population', 'Labour force', 'Employment', 'Unemployment', 'Unemployment rate',
                'Participation rate', 'Employment rate')
    AND regexp_full_match(c01, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(c13, '[+-]?[0-9]+(\.[0-9]+)?')
), facts AS (SELECT * FROM pop UNION ALL SELECT * FROM lab),
g AS (
  SELECT batch_id, count(*) AS valid_rows, count(DISTINCT (a, y, m)) AS distinct_keys FROM facts GROUP BY batch_id
), b AS (SELECT batch_id, max(table_id) AS table_id FROM source_rows GROUP BY batch_id)
SELECT b.batch_id, b.table_id, coalesce(valid_rows, 0) AS valid_rows, coalesce(distinct_keys, 0) AS distinct_keys,
       coalesce(valid_rows, 0) - coalesce(distinct_keys, 0) AS surplus,
       coalesce(valid_rows, 0) > 0 AND coalesce(valid_rows, 0) = coalesce(distinct_keys, 0) AS passes
FROM b LEFT JOIN g USING (batch_id)
