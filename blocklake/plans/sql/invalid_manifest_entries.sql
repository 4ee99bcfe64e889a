WITH docs AS (
  SELECT manifest_id, stage, CASE WHEN ok THEN doc ELSE '{}' END AS doc, ok AS obj FROM (
    SELECT *, CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS ok FROM manifests)
),
kv AS (
  SELECT manifest_id, stage, unnest(json_keys(doc)) AS k, unnest(json_extract(doc, '$.*')) AS v FROM docs WHERE obj
),
bad AS (
  SELECT DISTINCT manifest_id FROM kv
  WHERE json_type(v) <> 'ARRAY'
     OR coalesce(list_bool_or(list_transform(json_extract(v, '$[*]'), lambda e: json_type(e) <> 'VARCHAR')), false)
),
ok AS (SELECT * FROM kv WHERE manifest_id NOT IN (SELECT manifest_id FROM bad)),
items AS (SELECT manifest_id, stage, k, unnest(json_extract_string(v, '$[*]')) AS url FROM ok)
SELECT manifest_id, 'unparseable' AS problem, CAST(NULL AS VARCHAR) AS detail
FROM docs WHERE NOT obj OR manifest_id IN (SELECT manifest_id FROM bad)
UNION
SELECT manifest_id, 'unknown_table', k FROM ok
WHERE NOT ((stage = 'datalake' AND k IN ('ads_and_trackers', 'malware')) OR (stage = 'dwh' AND k = 'dwh'))
UNION
SELECT manifest_id, 'empty_list', k FROM ok WHERE json_array_length(v) = 0
UNION
SELECT manifest_id, 'duplicate_url', url FROM items GROUP BY manifest_id, k, url HAVING count(*) > 1
UNION
SELECT manifest_id, 'unregistered_url', url FROM items
WHERE stage = 'datalake' AND url NOT IN (SELECT url FROM feed_sources WHERE url IS NOT NULL)
