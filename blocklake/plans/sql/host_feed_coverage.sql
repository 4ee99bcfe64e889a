-- uses records
SELECT url, ads_sources, malware_sources, ads_sources > 0 AND malware_sources > 0 AS in_both FROM (
  SELECT url, count(DISTINCT source_id) FILTER (WHERE table_name = 'ads_and_trackers') AS ads_sources,
         count(DISTINCT source_id) FILTER (WHERE table_name = 'malware') AS malware_sources
  FROM valid GROUP BY url)
