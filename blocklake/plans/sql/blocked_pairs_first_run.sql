-- uses records
SELECT DISTINCT CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) AS hash_key_ip,
       CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR) AS hash_key_url
FROM records_v WHERE valid AND table_name = 'ads_and_trackers'
