-- uses records
, legacy AS (
  SELECT 'ads_and_trackers' AS table_name, ip, url, max(etl_timestamp) AS ts FROM legacy_lake_ads
  WHERE coalesce(length(ip) <= 20, true) AND coalesce(length(url) <= 255, true) GROUP BY ALL
  UNION ALL
  SELECT 'malware', NULL, url, max(etl_timestamp) FROM legacy_lake_malware
  WHERE coalesce(length(url) <= 255, true) GROUP BY ALL
),
entries AS (
  SELECT s.table_name, s.ip, s.url, i.run_ts AS refreshed FROM seen s, n, run_index i
  WHERE i.run_no = least(s.last_run + 1, n.n_runs)
  UNION ALL
  SELECT l.table_name, l.ip, l.url,
    coalesce((SELECT min(run_ts) FROM run_index WHERE run_ts > l.ts), (SELECT max(run_ts) FROM run_index))
  FROM legacy l LEFT JOIN seen s
    ON s.table_name = l.table_name AND s.ip IS NOT DISTINCT FROM l.ip AND s.url IS NOT DISTINCT FROM l.url
  WHERE s.table_name IS NULL AND l.ts IS NOT NULL
)
SELECT table_name,
  CASE WHEN table_name = 'ads_and_trackers' THEN CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) END AS hash_key_ip,
  CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR) AS hash_key_url, max(refreshed) AS etl_timestamp
FROM entries GROUP BY 1, 2, 3
