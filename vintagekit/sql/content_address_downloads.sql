-- Hash, size, batch ID and landing paths of each fetched archive.
WITH d AS (
  SELECT w.download_id, w.table_id, lower(sha256(w.content)) AS archive_sha256, octet_length(w.content) AS size_bytes,
         octet_length(w.content) = 0 OR k.table_id IS NULL AS rejected
  FROM downloads w LEFT JOIN datasets k ON k.table_id = w.table_id
), b AS (
  SELECT *, CASE WHEN NOT rejected THEN substr(replace(table_id, '-', ''), 1, 8) || '-' || substr(archive_sha256, 1, 16) END AS batch_id
  FROM d
)
SELECT download_id, table_id, archive_sha256, size_bytes, batch_id,
       'stats/' || table_id || '/batch_id=' || batch_id || '/source.zip' AS archive_path,
       'stats/' || table_id || '/batch_id=' || batch_id || '/data.csv' AS data_path,
       'stats/' || table_id || '/batch_id=' || batch_id || '/manifest.json' AS manifest_path,
       'stats/' || table_id || '/batch_id=' || batch_id || '/_READY.csv' AS marker_path,
       rejected
FROM b
