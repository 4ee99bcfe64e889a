SELECT 'ads_and_trackers' AS table_name, ip, url, max(etl_timestamp) AS etl_timestamp FROM legacy_lake_ads
WHERE coalesce(length(ip) <= 20, true) AND coalesce(length(url) <= 255, true) GROUP BY ip, url
UNION ALL
SELECT 'malware', NULL, url, max(etl_timestamp) FROM legacy_lake_malware
WHERE coalesce(length(url) <= 255, true) GROUP BY url
