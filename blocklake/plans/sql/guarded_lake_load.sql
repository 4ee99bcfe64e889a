-- uses records
, volumes AS (
  SELECT f.fetch_id, f.source_id, f.collector, f.run_ts, count(v.fetch_id) AS volume
  FROM cur_fetches f LEFT JOIN valid v USING (fetch_id) WHERE f.parse GROUP BY ALL
),
baseline AS (
  SELECT fetch_id, volume, count(*) OVER earlier AS runs, avg(volume) OVER earlier AS mean, stddev_samp(volume) OVER earlier AS spread
  FROM volumes
  WINDOW earlier AS (PARTITION BY source_id, collector ORDER BY run_ts, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
held AS (
  SELECT fetch_id FROM baseline
  WHERE runs >= 2 AND CASE WHEN spread > 0 THEN abs(volume - mean) / spread > 3 ELSE volume <> mean END
)
SELECT table_name, ip, url, max(run_ts) AS etl_timestamp
FROM valid WHERE fetch_id NOT IN (SELECT fetch_id FROM held) GROUP BY table_name, ip, url
