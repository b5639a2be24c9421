-- Conformed rows breaking a not-null or numeric-width rule, one row per broken rule.
WITH f AS (
  SELECT 'population' AS subject, batch_id, source_file, source_row_number, c02 AS name, c06 AS unit,
         round(try_cast(c01 AS DECIMAL(38,18)), 0) AS y, round(try_cast(c12 AS DECIMAL(38,18)), 0) AS v,
         1e18 AS lim
  FROM source_rows
  WHERE table_id = '71-10-0930-01' AND starts_with(c03, '2021S0503') AND c04 = 'Total - gender' AND c05 = 'All ages'
    AND regexp_full_match(c01, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(c12, '[+-]?[0-9]+(\.[0-9]+)?')
  UNION ALL
  SELECT 'labour_market', batch_id, source_file, source_row_number, c02, c07,
         round(try_cast(c01 AS DECIMAL(38,18)), 0), round(try_cast(c13 AS DECIMAL(38,18)), 3), 1e15
  FROM source_rows
  WHERE table_id = '36-10-0521-01' AND starts_with(c03, '2021S0503') AND c05 = 'Total - Gender'
    AND c06 = '15 years and over'
    AND c04 IN ('Population', 'Labour force', 'Employment', 'Unemployment', 'Unemployment rate',
                'Participation rate', 'Employment rate')
    AND regexp_full_match(c01, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(c13, '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT subject, batch_id, source_file, source_row_number, 'NULL_NAME' AS rule FROM f WHERE name IS NULL
UNION ALL SELECT subject, batch_id, source_file, source_row_number, 'NULL_UNIT' FROM f WHERE unit IS NULL
UNION ALL SELECT subject, batch_id, source_file, source_row_number, 'YEAR_RANGE' FROM f
  WHERE y IS NULL OR y < 0 OR y > 9999
UNION ALL SELECT subject, batch_id, source_file, source_row_number,
  CASE WHEN subject = 'population' THEN 'POPULATION_RANGE' ELSE 'VALUE_RANGE' END FROM f
  WHERE v IS NULL OR abs(v) >= lim
