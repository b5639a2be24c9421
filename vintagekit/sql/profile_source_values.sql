-- Most frequent values of c04 to c07 per dataset, top 100 (null is a value).
WITH long AS (
  SELECT table_id, 'c04' AS column_name, c04 AS value FROM source_rows
  UNION ALL SELECT table_id, 'c05', c05 FROM source_rows
  UNION ALL SELECT table_id, 'c06', c06 FROM source_rows
  UNION ALL SELECT table_id, 'c07', c07 FROM source_rows
), c AS (SELECT table_id, column_name, value, count(*) AS row_count FROM long GROUP BY ALL)
SELECT table_id, column_name, value_rank, value, row_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_id, column_name
                                    ORDER BY row_count DESC, value COLLATE "binary" ASC NULLS FIRST) AS INTEGER) AS value_rank
  FROM c
) WHERE value_rank <= 100
