-- uses records
, ranked AS (
  SELECT source_id, collector, status,
         row_number() OVER (PARTITION BY source_id, collector ORDER BY run_ts DESC, fetch_id DESC) AS rn
  FROM cur_fetches
)
SELECT r.source_id, r.collector, max(s.url) AS url, CAST(2 AS INTEGER) AS failed_runs
FROM ranked r JOIN feed_sources s USING (source_id)
WHERE r.rn <= 2 AND s.delisted_at IS NULL
GROUP BY r.source_id, r.collector
HAVING count(*) = 2 AND count(*) FILTER (WHERE r.status IS NULL OR r.status <> 200) = 2
