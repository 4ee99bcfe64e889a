-- uses records
SELECT 'ip' AS dimension, CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) AS hash_key, max(nullif(ip, '')) AS value
FROM lakes WHERE table_name = 'ads_and_trackers' GROUP BY 2
UNION ALL
SELECT 'url', CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR), max(nullif(url, '')) FROM lakes GROUP BY 2
