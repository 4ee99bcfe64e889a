SELECT f.fetch_id, f.source_id, coalesce(r.rows, 0) AS rows, coalesce(d.lines, 0) AS lines,
       coalesce(d.distinct_texts, 0) AS distinct_texts, coalesce(r.rows, 0) - coalesce(d.lines, 0) > 0 AS relanded
FROM feed_fetches f
LEFT JOIN (SELECT fetch_id, count(*) AS rows FROM feed_lines GROUP BY fetch_id) r USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) AS lines, count(DISTINCT line) AS distinct_texts
           FROM (SELECT DISTINCT ON (fetch_id, line_no) fetch_id, line_no, line FROM feed_lines) GROUP BY fetch_id) d
  USING (fetch_id)
WHERE f.status = 200
