-- uses records
, parsed AS (SELECT fetch_id, count(*) AS c FROM valid GROUP BY fetch_id),
rejects AS (
  SELECT run_ts, source_id, count(*) AS n FROM records
  WHERE table_name IS NULL OR table_name NOT IN ('ads_and_trackers', 'malware') OR length(ip) > 20 OR length(url) > 255
  GROUP BY run_ts, source_id
)
SELECT run_ts, source_id, 'fetch_failed' AS kind, coalesce(CAST(status AS VARCHAR), 'no response') AS detail
FROM cur_fetches WHERE NOT parse
UNION ALL
SELECT f.run_ts, f.source_id, 'empty_feed', NULL FROM cur_fetches f LEFT JOIN parsed p USING (fetch_id)
WHERE f.parse AND p.c IS NULL
UNION ALL
SELECT run_ts, source_id, 'rejects', CAST(n AS VARCHAR) FROM rejects
