-- The eleven-field marker row of each valid manifest, copied from the body as text.
WITH parsed AS (
  SELECT path, CASE WHEN json_valid(body) THEN body ELSE '[]' END AS body
  FROM manifest_files
), m AS (
  SELECT path, body,
         CASE WHEN strpos(path, 'batch_id=') > 0 THEN regexp_extract(path, 'batch_id=([^/]*)', 1) END AS path_batch_id
  FROM parsed
  WHERE json_type(body) = 'OBJECT'
), ok AS (
  SELECT * FROM m
  WHERE coalesce(json_extract_string(body, '$.schema_version') = '1.0', false)
    AND coalesce(json_extract_string(body, '$.status') = 'READY', false)
    AND coalesce(json_extract_string(body, '$.source_archive.role') = 'source_archive' AND json_extract_string(body, '$.data_csv.role') = 'data_csv', false)
    AND coalesce(regexp_full_match(json_extract_string(body, '$.source_archive.sha256'), '[0-9a-f]{64}')
                 AND regexp_full_match(json_extract_string(body, '$.data_csv.sha256'), '[0-9a-f]{64}'), false)
    AND coalesce(try_cast(json_extract_string(body, '$.source_archive.size_bytes') AS BIGINT) > 0
                 AND try_cast(json_extract_string(body, '$.data_csv.size_bytes') AS BIGINT) > 0, false)
    AND coalesce(try_cast(json_extract_string(body, '$.source_record_count') AS BIGINT) > 0, false)
    AND coalesce(json_extract_string(body, '$.batch_id') = path_batch_id
                 AND json_extract_string(body, '$.batch_id') = (json_extract_string(body, '$.product_id')) || '-' || substr(json_extract_string(body, '$.source_archive.sha256'), 1, 16), false)
)
SELECT json_extract_string(body, '$.table_id') AS table_id, json_extract_string(body, '$.batch_id') AS batch_id, json_extract_string(body, '$.subject') AS subject,
       json_extract_string(body, '$.source_url') AS source_url, json_extract_string(body, '$.source_last_modified_utc') AS source_last_modified_utc,
       json_extract_string(body, '$.ingested_at_utc') AS ingested_at_utc, json_extract_string(body, '$.source_archive.sha256') AS source_archive_sha256,
       json_extract_string(body, '$.data_csv.sha256') AS data_csv_sha256,
       CAST(try_cast(json_extract_string(body, '$.source_record_count') AS BIGINT) AS VARCHAR) AS source_record_count,
       json_extract_string(body, '$.data_csv.path') AS data_path, path AS manifest_path
FROM ok
