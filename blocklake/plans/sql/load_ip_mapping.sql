-- uses records
SELECT k.hash_key, k.ip, i.run_ts AS etl_timestamp FROM (
  SELECT CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) AS hash_key, max(nullif(ip, '')) AS ip, max(last_run) AS last_run
  FROM seen WHERE table_name = 'ads_and_trackers' GROUP BY 1) k CROSS JOIN n
JOIN run_index i ON i.run_no = least(k.last_run + 1, n.n_runs)
