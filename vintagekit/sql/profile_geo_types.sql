-- Frequency of geography types (characters 5 to 9 of the area ID) per dataset, top 100.
WITH c AS (
  SELECT table_id, substr(c03, 5, 5) AS geo_type, count(*) AS row_count FROM source_rows GROUP BY ALL
)
SELECT table_id, geo_type, row_count FROM (
  SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY row_count DESC, geo_type ASC NULLS FIRST) AS r FROM c
) WHERE r <= 100
