-- Shape, status and agreement checks of each landed manifest.
WITH parsed AS (
  SELECT path, CASE WHEN json_valid(body) THEN body ELSE '[]' END AS body FROM manifest_files
), m AS (
  SELECT path,
         CASE WHEN strpos(path, 'batch_id=') > 0 THEN regexp_extract(path, 'batch_id=([^/]*)', 1) END AS path_batch_id,
         json_type(body) = 'OBJECT' AS parses,
         body
  FROM parsed
), f AS (
  SELECT path, path_batch_id, parses,
    CASE WHEN parses THEN json_extract_string(body, '$.schema_version') END AS schema_version,
    CASE WHEN parses THEN json_extract_string(body, '$.status') END AS status,
    CASE WHEN parses THEN json_extract_string(body, '$.source_archive.role') END AS a_role,
    CASE WHEN parses THEN json_extract_string(body, '$.data_csv.role') END AS d_role,
    CASE WHEN parses THEN json_extract_string(body, '$.source_archive.sha256') END AS a_sha,
    CASE WHEN parses THEN json_extract_string(body, '$.data_csv.sha256') END AS d_sha,
    CASE WHEN parses THEN try_cast(json_extract_string(body, '$.source_archive.size_bytes') AS BIGINT) END AS a_size,
    CASE WHEN parses THEN try_cast(json_extract_string(body, '$.data_csv.size_bytes') AS BIGINT) END AS d_size,
    CASE WHEN parses THEN try_cast(json_extract_string(body, '$.source_record_count') AS BIGINT) END AS records,
    CASE WHEN parses THEN json_extract_string(body, '$.batch_id') END AS batch_id,
    CASE WHEN parses THEN json_extract_string(body, '$.product_id') END AS product_id
  FROM m
)
SELECT path, path_batch_id,
  CASE WHEN NOT parses THEN false ELSE len(codes) = 0 END AS is_valid,
  CASE WHEN NOT parses THEN ['UNPARSEABLE'] ELSE codes END AS failures
FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN coalesce(schema_version <> '1.0', true) THEN 'SCHEMA_VERSION' END,
    CASE WHEN coalesce(status <> 'READY', true) THEN 'STATUS' END,
    CASE WHEN coalesce(a_role <> 'source_archive' OR d_role <> 'data_csv', true) THEN 'ROLE' END,
    CASE WHEN coalesce(NOT (regexp_full_match(a_sha, '[0-9a-f]{64}') AND regexp_full_match(d_sha, '[0-9a-f]{64}')), true)
         THEN 'HASH_FORMAT' END,
    CASE WHEN coalesce(NOT (a_size > 0 AND d_size > 0), true) THEN 'SIZE' END,
    CASE WHEN coalesce(NOT (records > 0), true) THEN 'RECORD_COUNT' END,
    CASE WHEN coalesce(NOT (batch_id = path_batch_id AND batch_id = product_id || '-' || substr(a_sha, 1, 16)), true)
         THEN 'BATCH_MISMATCH' END
  ], lambda x: x IS NOT NULL)) AS codes
  FROM f
)
