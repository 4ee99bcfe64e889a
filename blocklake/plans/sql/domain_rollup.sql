-- uses records
, hosts AS (
  SELECT DISTINCT lower(url) AS host FROM lakes WHERE url <> '' AND NOT contains(url, '/') AND NOT contains(url, '*')
),
labels AS (SELECT host, string_split(host, '.') AS l FROM hosts),
suffixes AS (
  SELECT host, array_to_string(l[i:], '.') AS domain, len(l) - i + 1 AS depth
  FROM labels, range(1, len(l)) r(i)
  WHERE len(l) >= 2
)
SELECT domain, count(*) AS hosts, CAST(max(depth) AS INTEGER) AS depth FROM suffixes GROUP BY domain
