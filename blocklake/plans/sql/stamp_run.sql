-- uses records
SELECT r.run_ts,
       coalesce(sum(CASE WHEN v.table_name = 'ads_and_trackers' THEN 1 ELSE 0 END), 0) AS written_ads,
       coalesce(sum(CASE WHEN v.table_name = 'malware' THEN 1 ELSE 0 END), 0) AS written_malware
FROM (SELECT DISTINCT run_ts FROM cur_fetches WHERE parse) r
LEFT JOIN (SELECT DISTINCT run_ts, table_name, ip, url FROM valid) v USING (run_ts)
GROUP BY r.run_ts
