-- uses records
SELECT fetch_id, line_no, tok1 AS token FROM tokens_all WHERE is_current AND format = 'adblock' AND tok1 IS NOT NULL
