-- uses records
, seen_runs AS (SELECT DISTINCT ip, url, run_no FROM valid WHERE table_name = 'ads_and_trackers')
SELECT i.run_ts, s.ip, s.url, j.run_ts AS etl_timestamp FROM (
  SELECT r.run_no AS incoming, k.ip, k.url, max(k.run_no) AS last_before
  FROM seen_runs k JOIN run_index r ON k.run_no < r.run_no
  GROUP BY r.run_no, k.ip, k.url) s
JOIN run_index i ON i.run_no = s.incoming
JOIN run_index j ON j.run_no = s.last_before
WHERE NOT EXISTS (SELECT 1 FROM seen_runs x WHERE x.ip = s.ip AND x.url = s.url AND x.run_no = s.incoming)
