-- HTTP Last-Modified text to a UTC instant (weekday ignored), falling back to the fetch time.
WITH p AS (
  SELECT download_id, fetched_at,
         regexp_extract(last_modified,
           '^\s*(?:[A-Za-z]+,?\s+)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\s+([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\s+([A-Za-z]+|[+-][0-9]{4}))?\s*$',
           ['d', 'mon', 'y', 'h', 'mi', 's', 'z']) AS m
  FROM downloads
), q AS (
  SELECT download_id, fetched_at, m,
         list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                       lower(m.mon)) AS month,
         upper(m.z) AS zone
  FROM p
), t AS (
  SELECT download_id, fetched_at,
         CASE WHEN m.d <> '' AND month IS NOT NULL AND (zone IN ('', 'GMT', 'UTC', 'UT', 'Z') OR regexp_full_match(zone, '[+-][0-9]{4}'))
              THEN try_cast(printf('%s-%02d-%02d %s:%s:%s', m.y, month, try_cast(m.d AS INTEGER), m.h, m.mi, m.s) AS TIMESTAMP)
                   - CASE WHEN regexp_full_match(zone, '[+-][0-9]{4}')
                          THEN (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                               * (coalesce(try_cast(zone[2:3] AS INTEGER), 0) * INTERVAL 1 HOUR + coalesce(try_cast(zone[4:5] AS INTEGER), 0) * INTERVAL 1 MINUTE)
                          ELSE INTERVAL 0 MINUTE END
         END AS utc
  FROM q
)
SELECT download_id, utc AS last_modified_utc, coalesce(utc, fetched_at AT TIME ZONE 'UTC') AS release_ts FROM t
