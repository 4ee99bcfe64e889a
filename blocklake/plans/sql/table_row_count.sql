-- uses records
, keys AS (
  SELECT 'datalake.' || table_name AS table_name, first_run, last_run FROM seen
  UNION ALL
  SELECT 'dwh.hash_key_ip_mapping', min(first_run), max(last_run) FROM seen WHERE table_name = 'ads_and_trackers'
    GROUP BY md5(coalesce(ip, ''))
  UNION ALL
  SELECT 'dwh.hash_key_url_mapping', min(first_run), max(last_run) FROM seen GROUP BY md5(coalesce(url, ''))
  UNION ALL
  SELECT 'dwh.ads_and_trackers', min(first_run), max(last_run) FROM seen WHERE table_name = 'ads_and_trackers'
    GROUP BY md5(coalesce(ip, '')), md5(coalesce(url, ''))
  UNION ALL
  SELECT 'dwh.malware', min(first_run), max(last_run) FROM seen WHERE table_name = 'malware'
    GROUP BY md5(coalesce(url, ''))
),
names AS (
  SELECT unnest(['datalake.ads_and_trackers', 'datalake.malware', 'dwh.hash_key_ip_mapping',
                 'dwh.hash_key_url_mapping', 'dwh.ads_and_trackers', 'dwh.malware']) AS table_name
)
SELECT i.run_ts, t.table_name, (SELECT count(*) FROM keys k WHERE k.table_name = t.table_name AND k.first_run <= i.run_no) AS res_row_count
FROM run_index i, names t
