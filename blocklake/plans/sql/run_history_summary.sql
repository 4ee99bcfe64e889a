SELECT r.run_id, r.run_ts, r.attempt, r.state,
       count(f.fetch_id) AS fetches,
       count(f.fetch_id) FILTER (WHERE f.status = 200) AS ok_fetches,
       count(f.fetch_id) FILTER (WHERE f.status IS NULL OR f.status <> 200) AS failed_fetches,
       coalesce((SELECT count(*) FROM (SELECT DISTINCT l.fetch_id, l.line_no FROM feed_lines l
                 JOIN feed_fetches g USING (fetch_id) WHERE g.run_id = r.run_id AND g.status = 200)), 0) AS landed_lines
FROM etl_runs r LEFT JOIN feed_fetches f USING (run_id)
GROUP BY r.run_id, r.run_ts, r.attempt, r.state
