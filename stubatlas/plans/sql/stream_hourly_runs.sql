SELECT root_id, date_trunc('hour', started_at) AS hour_start,
       count(*) AS n_runs,
       count(*) FILTER (passed) AS n_passed,
       count(*) FILTER (NOT passed) AS n_failed,
       count(*) FILTER (exit_code IS NULL) AS n_not_started
FROM {{_runs}}
WHERE logged_at <= started_at + INTERVAL 2 HOUR
GROUP BY ALL
