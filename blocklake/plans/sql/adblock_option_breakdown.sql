-- uses records
SELECT source_id, option, count(*) AS rules FROM (
  SELECT source_id,
         CASE WHEN starts_with(t, '$') THEN t ELSE '' END AS option
  FROM (SELECT source_id, regexp_replace(regexp_extract(line, '(?s)\|\|[^|^]+\^(.*)', 1), '[\t-\r\x1c-\x20\x85\p{Zs}]+\z', '') AS t
        FROM tokens_all WHERE is_current AND format = 'adblock' AND tok1 IS NOT NULL))
GROUP BY source_id, option
