-- uses records
SELECT url AS host, '||' || url || '^' AS rule, bool_or(table_name = 'malware') AS malware FROM lakes
WHERE regexp_full_match(url, '[^\t-\r\x1c-\x20\x85\p{Zs}]+') AND NOT contains(url, '|') AND NOT contains(url, '^')
GROUP BY url
