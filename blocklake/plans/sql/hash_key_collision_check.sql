SELECT 'none' AS dimension, 'none' AS hash_key, CAST(0 AS BIGINT) AS values_count WHERE false
