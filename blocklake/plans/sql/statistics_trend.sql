-- uses records
, sizes AS (
  SELECT i.run_no, i.run_ts, t.table_name,
         (SELECT count(*) FROM seen s WHERE s.table_name = t.table_name AND s.first_run <= i.run_no) AS res_row_count
  FROM run_index i, (SELECT unnest(['ads_and_trackers', 'malware']) AS table_name) t
),
parsed AS (
  SELECT run_no, table_name, count(*) AS parsed FROM valid GROUP BY run_no, table_name
)
SELECT s.run_ts, s.table_name, coalesce(p.parsed, 0) AS parsed, s.res_row_count,
       s.res_row_count - lag(s.res_row_count) OVER (PARTITION BY s.table_name ORDER BY s.run_no) AS growth
FROM sizes s LEFT JOIN parsed p USING (run_no, table_name)
