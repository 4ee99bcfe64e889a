-- uses records
SELECT source_id, max(f.url) AS url, count(*) AS fetches,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       max(run_ts) FILTER (WHERE status = 200) AS last_ok_run_ts,
       count(*) FILTER (WHERE status = 200) / count(*) AS ok_ratio
FROM cur_fetches f GROUP BY source_id
