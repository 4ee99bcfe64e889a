-- uses records
, sets AS (SELECT DISTINCT source_id, url FROM valid),
sizes AS (SELECT source_id, count(*) AS size FROM sets GROUP BY source_id)
SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS shared,
       count(*) / (max(sa.size) + max(sb.size) - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.url = b.url AND a.source_id < b.source_id
JOIN sizes sa ON sa.source_id = a.source_id JOIN sizes sb ON sb.source_id = b.source_id
GROUP BY a.source_id, b.source_id
