SELECT *, sum(n_passed) OVER last_week / sum(n_runs) OVER last_week AS pass_rate_7d
FROM (
    SELECT root_id, library_path, started_at::DATE AS day,
           count(*) AS n_runs,
           count(*) FILTER (passed) AS n_passed,
           last(passed ORDER BY started_at, run_id) AS last_passed
    FROM {{_runs}}
    WHERE test_id IS NULL
    GROUP BY ALL
)
WINDOW last_week AS (PARTITION BY root_id, library_path ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
