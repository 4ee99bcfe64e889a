-- uses records
SELECT lower(url) AS host, count(DISTINCT url) AS variants, count(DISTINCT table_name) AS tables
FROM lakes WHERE url <> '' GROUP BY lower(url) HAVING count(DISTINCT url) > 1
