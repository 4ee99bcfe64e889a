SELECT run_id, run_ts, attempt,
       CAST(sign(us) * floor((abs(us) + 300000) / 600000) / 100.0 AS DOUBLE) AS minutes
FROM (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS us FROM etl_runs)
