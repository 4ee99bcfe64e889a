-- uses records
SELECT DISTINCT lower(url) AS host, '0.0.0.0 ' || lower(url) AS line FROM lakes
WHERE table_name = 'ads_and_trackers' AND regexp_full_match(url, '[^\t-\r\x1c-\x20\x85\p{Zs}]+') AND NOT contains(url, '#')
