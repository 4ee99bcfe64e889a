-- Shared common table expressions: runs, downloads, landed lines and parsed
-- records. Whitespace is tab..CR, U+001C..U+0020, U+0085 and Unicode space
-- separators; an Adblock rule is '||' + host + '^'.
WITH
runs_all AS (
  SELECT *, attempt = max(attempt) OVER (PARTITION BY run_ts) AS is_current FROM etl_runs
),
run_index AS (
  SELECT run_ts, CAST(row_number() OVER (ORDER BY run_ts) AS INTEGER) AS run_no, count(*) OVER () AS n_runs
  FROM (SELECT DISTINCT run_ts FROM etl_runs WHERE run_ts IS NOT NULL)
),
feeds AS (
  SELECT source_id, table_name, url, ordinal, declared_format, listed_at, delisted_at,
         CASE WHEN declared_format IS NOT NULL THEN declared_format
              WHEN ends_with(url, '.txt') THEN 'adblock' ELSE 'hosts' END AS format
  FROM feed_sources
),
fetches AS (
  SELECT f.fetch_id, f.run_id, r.run_ts, r.collector, r.attempt, r.is_current, f.source_id, f.status,
         coalesce(f.status = 200, false) AS parse, s.table_name, s.url, s.ordinal, s.format, i.run_no
  FROM feed_fetches f JOIN runs_all r USING (run_id) LEFT JOIN feeds s USING (source_id)
  LEFT JOIN run_index i USING (run_ts)
),
cur_fetches AS (SELECT * FROM fetches WHERE is_current),
distinct_lines AS (
  SELECT DISTINCT ON (fetch_id, line_no) fetch_id, line_no, line FROM feed_lines
),
landed_all AS (
  SELECT l.fetch_id, l.line_no, l.line, f.run_ts, f.run_no, f.collector, f.source_id, f.table_name,
         f.url, f.ordinal, f.format, f.is_current
  FROM distinct_lines l JOIN fetches f USING (fetch_id) WHERE f.parse
),
landed AS (SELECT * FROM landed_all WHERE is_current),
tokens_all AS (
  SELECT *,
    CASE WHEN format = 'adblock' THEN nullif(regexp_extract(line, '\|\|([^|^]+)\^', 1), '')
         ELSE nullif(regexp_extract(line, '^[\t-\r\x1c-\x20\x85\p{Zs}]*([^\t-\r\x1c-\x20\x85\p{Zs}]+)(?:[\t-\r\x1c-\x20\x85\p{Zs}]+([^\t-\r\x1c-\x20\x85\p{Zs}]+))?', 1), '') END AS tok1,
    CASE WHEN format = 'adblock' THEN NULL
         ELSE nullif(regexp_extract(line, '^[\t-\r\x1c-\x20\x85\p{Zs}]*([^\t-\r\x1c-\x20\x85\p{Zs}]+)(?:[\t-\r\x1c-\x20\x85\p{Zs}]+([^\t-\r\x1c-\x20\x85\p{Zs}]+))?', 2), '') END AS tok2
  FROM landed_all
),
records_all AS (
  SELECT run_ts, run_no, collector, fetch_id, line_no, source_id, table_name, ordinal, is_current,
    CASE WHEN table_name = 'ads_and_trackers' THEN (CASE WHEN tok2 IS NULL THEN '' ELSE tok1 END) END AS ip,
    CASE WHEN table_name = 'ads_and_trackers' THEN coalesce(tok2, tok1)
         WHEN table_name = 'malware' THEN (CASE WHEN tok2 IS NULL THEN tok1 ELSE '' END) END AS url
  FROM tokens_all
  WHERE tok1 IS NOT NULL AND (format = 'adblock' OR NOT starts_with(tok1, '#'))
),
records_v AS (
  SELECT *, coalesce(length(ip) <= 20, true) AND coalesce(length(url) <= 255, true) AS valid FROM records_all
),
records AS (SELECT * FROM records_v WHERE is_current),
valid AS (SELECT * FROM records WHERE valid AND table_name IN ('ads_and_trackers', 'malware')),
seen AS (
  SELECT table_name, ip, url, min(run_no) AS first_run, max(run_no) AS last_run
  FROM valid GROUP BY table_name, ip, url
),
lakes AS (
  SELECT s.table_name, s.ip, s.url, i.run_ts AS etl_timestamp, s.first_run, s.last_run
  FROM seen s JOIN run_index i ON i.run_no = s.last_run
),
n AS (SELECT coalesce(max(run_no), 0) AS n_runs FROM run_index)
