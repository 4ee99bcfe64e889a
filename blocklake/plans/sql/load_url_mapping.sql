-- uses records
SELECT k.hash_key, k.url, i.run_ts AS etl_timestamp FROM (
  SELECT CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR) AS hash_key, max(nullif(url, '')) AS url, max(last_run) AS last_run
  FROM seen GROUP BY 1) k CROSS JOIN n
JOIN run_index i ON i.run_no = least(k.last_run + 1, n.n_runs)
