-- Control rows as read back from marker CSVs: empty text and NULL become null.
SELECT
  CASE WHEN table_id IN ('', 'NULL') THEN NULL ELSE table_id END AS table_id,
  CASE WHEN batch_id IN ('', 'NULL') THEN NULL ELSE batch_id END AS batch_id,
  CASE WHEN subject IN ('', 'NULL') THEN NULL ELSE subject END AS subject,
  CASE WHEN source_url IN ('', 'NULL') THEN NULL ELSE source_url END AS source_url,
  CASE WHEN source_last_modified_utc IN ('', 'NULL') THEN NULL ELSE source_last_modified_utc END AS source_last_modified_utc,
  CASE WHEN ingested_at_utc IN ('', 'NULL') THEN NULL ELSE ingested_at_utc END AS ingested_at_utc,
  CASE WHEN source_archive_sha256 IN ('', 'NULL') THEN NULL ELSE source_archive_sha256 END AS source_archive_sha256,
  CASE WHEN data_csv_sha256 IN ('', 'NULL') THEN NULL ELSE data_csv_sha256 END AS data_csv_sha256,
  CASE WHEN source_record_count IN ('', 'NULL') THEN NULL ELSE source_record_count END AS source_record_count,
  CASE WHEN data_path IN ('', 'NULL') THEN NULL ELSE data_path END AS data_path,
  CASE WHEN manifest_path IN ('', 'NULL') THEN NULL ELSE manifest_path END AS manifest_path
FROM batch_control
