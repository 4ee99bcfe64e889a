-- uses records
SELECT fetch_id, line_no, line FROM tokens_all
WHERE is_current AND format = 'hosts' AND tok1 IS NOT NULL AND NOT starts_with(tok1, '#')
