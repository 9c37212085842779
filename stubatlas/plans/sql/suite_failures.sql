WITH lines AS (
    SELECT root_id, library_path, run_id, started_at, is_latest,
           regexp_replace(unnest(string_split(stdout, chr(10))), '\r$', '') AS line
    FROM (
        SELECT *, row_number() OVER (PARTITION BY root_id, library_path ORDER BY started_at DESC, run_id DESC) = 1
                      AS is_latest
        FROM {{_runs}}
        WHERE test_id IS NULL
    )
)
SELECT root_id, library_path, pieces[1] AS failed_test,
       count(DISTINCT run_id) AS n_runs,
       count(DISTINCT run_id) FILTER (starts_with(pieces[2], 'NotImplementedError')) AS n_stub_runs,
       min(started_at) AS first_failed_at,
       max(started_at) AS last_failed_at,
       bool_or(is_latest) AS in_latest_run
FROM (SELECT *, string_split(substr(line, 8), ' - ') AS pieces FROM lines WHERE starts_with(line, 'FAILED '))
WHERE pieces[1] <> ''
GROUP BY ALL
