-- uses records
, seen_runs AS (SELECT DISTINCT ip, url, run_no FROM valid WHERE table_name = 'ads_and_trackers')
SELECT i.run_ts, d.ip, d.url, j.run_ts AS etl_timestamp FROM (
  SELECT r AS run_no, ip, url, max(run_no) AS last_run
  FROM (SELECT ip, url, run_no, unnest([run_no, run_no + 1]) AS r FROM seen_runs), n
  WHERE r <= n.n_runs GROUP BY r, ip, url) d
JOIN run_index i ON i.run_no = d.run_no JOIN run_index j ON j.run_no = d.last_run
