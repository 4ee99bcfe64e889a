-- uses records
, active AS (SELECT DISTINCT table_name, run_no FROM valid),
targets AS (
  SELECT * FROM (VALUES ('hash_key_ip_mapping', 'ads_and_trackers'), ('hash_key_url_mapping', 'ads_and_trackers'),
                        ('hash_key_url_mapping', 'malware'), ('ads_and_trackers', 'ads_and_trackers'),
                        ('malware', 'malware')) t(target, source)
),
writes AS (
  SELECT DISTINCT t.target, unnest([a.run_no, a.run_no + 1]) AS w FROM active a JOIN targets t ON t.source = a.table_name
),
grid AS (SELECT i.run_no, i.run_ts, t.target FROM run_index i, (SELECT DISTINCT target FROM targets) t)
SELECT g.run_ts, g.target AS table_name, j.run_ts AS watermark
FROM grid g LEFT JOIN (
  SELECT g2.run_no, g2.target, max(w.w) AS wm FROM grid g2 JOIN writes w ON w.target = g2.target AND w.w < g2.run_no
  GROUP BY g2.run_no, g2.target) m ON m.run_no = g.run_no AND m.target = g.target
LEFT JOIN run_index j ON j.run_no = m.wm
