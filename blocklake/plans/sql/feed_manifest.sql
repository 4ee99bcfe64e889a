WITH docs AS (
  SELECT manifest_id, doc FROM (
    SELECT manifest_id, CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS doc FROM manifests
    WHERE stage = 'datalake')
  WHERE doc IS NOT NULL
),
kv AS (
  SELECT manifest_id, unnest(json_keys(doc)) AS k, unnest(json_extract(doc, '$.*')) AS v,
         unnest(range(CAST(len(json_keys(doc)) AS BIGINT))) AS table_order
  FROM docs
),
bad AS (
  SELECT DISTINCT manifest_id FROM kv
  WHERE json_type(v) <> 'ARRAY'
     OR coalesce(list_bool_or(list_transform(json_extract(v, '$[*]'), lambda e: json_type(e) <> 'VARCHAR')), false)
)
SELECT manifest_id, CAST(table_order AS INTEGER) AS table_order, k AS table_name,
       CAST(unnest(range(CAST(json_array_length(v) AS BIGINT))) AS INTEGER) AS ordinal, unnest(json_extract_string(v, '$[*]')) AS url
FROM kv WHERE manifest_id NOT IN (SELECT manifest_id FROM bad)
