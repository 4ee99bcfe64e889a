-- uses records
, seen_runs AS (SELECT DISTINCT url, run_no FROM valid)
SELECT DISTINCT i.run_ts, s.url
FROM (SELECT url, unnest([run_no, run_no + 1]) AS r FROM seen_runs) s, n
JOIN run_index i ON true
WHERE s.r <= n.n_runs AND i.run_no = s.r
