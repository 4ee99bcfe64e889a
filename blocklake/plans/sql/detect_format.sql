-- uses records
SELECT source_id, url, format FROM feeds
