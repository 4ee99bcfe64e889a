-- uses records
SELECT table_name, ip, url, etl_timestamp FROM lakes
