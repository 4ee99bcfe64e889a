-- uses records
SELECT url, etl_timestamp FROM lakes WHERE table_name = 'malware'
