-- uses records
, allowed AS (
  SELECT tok1 AS url, count(DISTINCT source_id) AS allow_sources FROM tokens_all
  WHERE is_current AND format = 'adblock' AND tok1 IS NOT NULL AND starts_with(line, '@@') GROUP BY tok1
)
SELECT a.url, a.allow_sources,
       EXISTS (SELECT 1 FROM lakes l WHERE l.table_name = 'ads_and_trackers' AND l.url = a.url) AS in_ads,
       EXISTS (SELECT 1 FROM lakes l WHERE l.table_name = 'malware' AND l.url = a.url) AS in_malware
FROM allowed a
WHERE EXISTS (SELECT 1 FROM lakes l WHERE l.url = a.url)
