-- uses records
SELECT value, CAST(CAST(md5(coalesce(value, '')) AS UUID) AS VARCHAR) AS hash_key
FROM (SELECT url AS value FROM valid UNION SELECT '')
