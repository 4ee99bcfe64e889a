-- uses records
, target AS (
  SELECT ip, url, max(etl_timestamp) AS etl_timestamp FROM legacy_lake_ads
  WHERE coalesce(length(ip) <= 20, true) AND coalesce(length(url) <= 255, true) GROUP BY ip, url
),
batch AS (
  SELECT DISTINCT v.ip, v.url, i.run_ts AS etl_timestamp FROM valid v JOIN run_index i ON i.run_no = 1
  WHERE v.table_name = 'ads_and_trackers' AND v.run_no = 1
)
SELECT t.* FROM target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.ip = t.ip AND b.url = t.url)
UNION ALL
SELECT * FROM batch
