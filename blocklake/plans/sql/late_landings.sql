WITH landed AS (SELECT fetch_id, min(landed_at) AS landed FROM feed_lines GROUP BY fetch_id),
runs AS (SELECT DISTINCT collector, run_ts FROM etl_runs),
nxt AS (SELECT collector, run_ts, lead(run_ts) OVER (PARTITION BY collector ORDER BY run_ts) AS next_run_ts FROM runs)
SELECT f.fetch_id, f.source_id, r.run_ts, l.landed, n.next_run_ts
FROM feed_fetches f JOIN etl_runs r USING (run_id) JOIN landed l USING (fetch_id)
JOIN nxt n ON n.collector = r.collector AND n.run_ts = r.run_ts
WHERE l.landed >= n.next_run_ts
