-- uses records
, wh AS (
  SELECT 'datalake.' || table_name AS table_name, last_run FROM seen
  UNION ALL
  SELECT 'dwh.hash_key_ip_mapping', max(last_run) + 1 FROM seen WHERE table_name = 'ads_and_trackers' GROUP BY md5(coalesce(ip, ''))
  UNION ALL
  SELECT 'dwh.hash_key_url_mapping', max(last_run) + 1 FROM seen GROUP BY md5(coalesce(url, ''))
  UNION ALL
  SELECT 'dwh.ads_and_trackers', max(last_run) + 1 FROM seen WHERE table_name = 'ads_and_trackers'
    GROUP BY md5(coalesce(ip, '')), md5(coalesce(url, ''))
  UNION ALL
  SELECT 'dwh.malware', max(last_run) + 1 FROM seen WHERE table_name = 'malware' GROUP BY md5(coalesce(url, ''))
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (WHERE least(last_run, n.n_runs) = n.n_runs) AS stamped_rows
FROM wh, n GROUP BY table_name
