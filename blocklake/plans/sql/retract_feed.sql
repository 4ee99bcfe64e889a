-- uses records
, sightings AS (
  SELECT v.table_name, v.ip, v.url, v.run_ts AS listed, coalesce(i.run_ts, v.run_ts) AS refreshed,
         v.source_id IS DISTINCT FROM (SELECT min(source_id) FROM feed_sources) AS stays
  FROM valid v LEFT JOIN run_index i ON i.run_no = v.run_no + 1
),
hashed AS (
  SELECT *, CASE WHEN table_name = 'ads_and_trackers' THEN CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) END AS k_ip,
         CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR) AS k_url
  FROM sightings
),
all_tables AS (
  SELECT 'datalake.' || table_name AS table_name, k_ip, k_url, listed AS ts, stays FROM hashed
  UNION ALL SELECT 'dwh.' || table_name, k_ip, k_url, refreshed, stays FROM hashed
  UNION ALL SELECT 'dwh.hash_key_ip_mapping', k_ip, NULL, refreshed, stays FROM hashed WHERE k_ip IS NOT NULL
  UNION ALL SELECT 'dwh.hash_key_url_mapping', NULL, k_url, refreshed, stays FROM hashed
)
SELECT table_name, k_ip AS hash_key_ip, k_url AS hash_key_url, max(ts) AS old_timestamp,
       max(ts) FILTER (WHERE stays) AS new_timestamp
FROM all_tables GROUP BY 1, 2, 3
HAVING max(ts) IS DISTINCT FROM max(ts) FILTER (WHERE stays)
