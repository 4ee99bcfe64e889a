SELECT 'none' AS fact_table, 'none' AS column_name, 'none' AS hash_key WHERE false
