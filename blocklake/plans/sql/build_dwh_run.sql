-- uses records
, wh AS (
  SELECT 'hash_key_ip_mapping' AS table_name, max(last_run) + 1 AS stamp_run FROM seen WHERE table_name = 'ads_and_trackers' GROUP BY md5(coalesce(ip, ''))
  UNION ALL
  SELECT 'hash_key_url_mapping', max(last_run) + 1 FROM seen GROUP BY md5(coalesce(url, ''))
  UNION ALL
  SELECT 'ads_and_trackers', max(last_run) + 1 FROM seen WHERE table_name = 'ads_and_trackers'
    GROUP BY md5(coalesce(ip, '')), md5(coalesce(url, ''))
  UNION ALL
  SELECT 'malware', max(last_run) + 1 FROM seen WHERE table_name = 'malware' GROUP BY md5(coalesce(url, ''))
)
SELECT table_name, count(*) AS res_row_count, count(*) FILTER (WHERE least(stamp_run, n.n_runs) = n.n_runs) AS stamped_rows
FROM wh, n GROUP BY table_name
