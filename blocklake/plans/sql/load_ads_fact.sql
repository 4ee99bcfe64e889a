-- uses records
SELECT k.hash_key_ip, k.hash_key_url, i.run_ts AS etl_timestamp FROM (
  SELECT CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) AS hash_key_ip,
         CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR) AS hash_key_url, max(last_run) AS last_run
  FROM seen WHERE table_name = 'ads_and_trackers' GROUP BY 1, 2) k CROSS JOIN n
JOIN run_index i ON i.run_no = least(k.last_run + 1, n.n_runs)
