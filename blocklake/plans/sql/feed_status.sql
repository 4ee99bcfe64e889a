-- uses records
SELECT fetch_id, run_ts, source_id, status, parse FROM cur_fetches
