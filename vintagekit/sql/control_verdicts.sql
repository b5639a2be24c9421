-- Parsed and validated control rows: one row per control row.
WITH p AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(ingested_at_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(CASE WHEN regexp_matches(ingested_at_utc, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN replace(ingested_at_utc, ' ', 'T')
                            ELSE replace(ingested_at_utc, ' ', 'T') || '+00:00' END AS TIMESTAMPTZ) END AS ing,
    CASE WHEN regexp_full_match(source_last_modified_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(CASE WHEN regexp_matches(source_last_modified_utc, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN replace(source_last_modified_utc, ' ', 'T')
                            ELSE replace(source_last_modified_utc, ' ', 'T') || '+00:00' END AS TIMESTAMPTZ) END AS rel,
    CASE WHEN regexp_full_match(source_record_count, '[0-9]+') THEN try_cast(source_record_count AS BIGINT) END AS expected
  FROM batch_control c
), v AS (
  SELECT p.*, coalesce(rel, ing) AS release_ts, d.table_id AS known
  FROM p LEFT JOIN datasets d ON d.table_id = p.table_id
)
SELECT batch_id, source_file, source_loaded_at AT TIME ZONE 'UTC' AS source_loaded_at,
       ing AT TIME ZONE 'UTC' AS ingested_at, release_ts AT TIME ZONE 'UTC' AS release_ts,
       expected AS expected_record_count,
       coalesce(expected > 0 AND release_ts IS NOT NULL AND ing IS NOT NULL AND known IS NOT NULL
         AND regexp_full_match(batch_id, '[0-9]{8}-[0-9a-f]{16}')
         AND starts_with(batch_id, substr(replace(table_id, '-', ''), 1, 8) || '-')
         AND regexp_full_match(source_archive_sha256, '[0-9a-f]{64}')
         AND regexp_full_match(data_csv_sha256, '[0-9a-f]{64}')
         AND data_path = 'stats/' || table_id || '/batch_id=' || batch_id || '/data.csv'
         AND manifest_path = 'stats/' || table_id || '/batch_id=' || batch_id || '/manifest.json', false) AS is_valid
FROM v
