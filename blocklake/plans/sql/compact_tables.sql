-- uses records
, listed AS (SELECT DISTINCT table_name, ip, url, run_no FROM valid),
refreshed AS (
  SELECT table_name, ip, url, run_no FROM listed
  UNION SELECT table_name, ip, url, run_no + 1 FROM listed, n WHERE run_no < n.n_runs
),
written AS (
  SELECT 'datalake.' || table_name AS table_name, run_no, concat_ws(chr(0), coalesce(ip, ''), url) AS key FROM listed
  UNION SELECT 'dwh.' || table_name, run_no, CASE WHEN table_name = 'malware' THEN '' ELSE CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) END || CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR) FROM refreshed
  UNION SELECT 'dwh.hash_key_ip_mapping', run_no, CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) FROM refreshed WHERE table_name = 'ads_and_trackers'
  UNION SELECT 'dwh.hash_key_url_mapping', run_no, CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR) FROM refreshed
),
names AS (
  SELECT unnest(['datalake.ads_and_trackers', 'datalake.malware', 'dwh.hash_key_ip_mapping', 'dwh.hash_key_url_mapping',
                 'dwh.ads_and_trackers', 'dwh.malware']) AS table_name
)
SELECT table_name, count(DISTINCT run_no) AS batches_before, count(key) AS rows_before,
       least(count(DISTINCT run_no), 1) AS batches_after, count(DISTINCT key) AS rows_after
FROM names LEFT JOIN written USING (table_name) GROUP BY table_name
