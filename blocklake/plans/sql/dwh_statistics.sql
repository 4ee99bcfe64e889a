-- uses records
, keys AS (
  SELECT 'hash_key_ip_mapping' AS table_name, min(first_run) AS first_run FROM seen WHERE table_name = 'ads_and_trackers'
    GROUP BY md5(coalesce(ip, ''))
  UNION ALL
  SELECT 'hash_key_url_mapping', min(first_run) FROM seen GROUP BY md5(coalesce(url, ''))
  UNION ALL
  SELECT 'ads_and_trackers', min(first_run) FROM seen WHERE table_name = 'ads_and_trackers'
    GROUP BY md5(coalesce(ip, '')), md5(coalesce(url, ''))
  UNION ALL
  SELECT 'malware', min(first_run) FROM seen WHERE table_name = 'malware' GROUP BY md5(coalesce(url, ''))
),
names AS (
  SELECT unnest(['hash_key_ip_mapping', 'hash_key_url_mapping', 'ads_and_trackers', 'malware']) AS table_name
)
SELECT i.run_ts AS etl_timestamp, 'populate_dwh' AS stage, 'dwh' AS schema, t.table_name,
       (SELECT count(*) FROM keys k WHERE k.table_name = t.table_name AND k.first_run <= i.run_no) AS res_row_count,
       CAST(NULL AS DOUBLE) AS execution_time_min, CAST(NULL AS TIMESTAMPTZ) AS load_timestamp
FROM run_index i, names t
