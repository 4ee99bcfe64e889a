-- uses records
, pairs AS (
  SELECT DISTINCT CAST(CAST(md5(coalesce(ip, '')) AS UUID) AS VARCHAR) AS hash_key_ip,
         CAST(CAST(md5(coalesce(url, '')) AS UUID) AS VARCHAR) AS hash_key_url, run_no
  FROM valid WHERE table_name = 'ads_and_trackers'
),
delta AS (
  SELECT DISTINCT hash_key_ip, hash_key_url, unnest([run_no, run_no + 1]) AS r FROM pairs
),
cand AS (
  SELECT d.r, d.hash_key_ip, d.hash_key_url,
         (SELECT max(p.run_no) FROM pairs p WHERE p.hash_key_ip = d.hash_key_ip AND p.hash_key_url = d.hash_key_url
            AND p.run_no < d.r) AS last_before
  FROM delta d, n WHERE d.r >= 2 AND d.r <= n.n_runs
)
SELECT i.run_ts, c.hash_key_ip, c.hash_key_url, j.run_ts AS old_timestamp
FROM cand c JOIN run_index i ON i.run_no = c.r JOIN run_index j ON j.run_no = least(c.last_before + 1, c.r - 1)
WHERE c.last_before IS NOT NULL
