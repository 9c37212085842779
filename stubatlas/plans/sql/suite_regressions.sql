WITH suites AS (
    SELECT *, row_number() OVER history AS number, lag(passed) OVER history AS follows_pass,
           lag(run_id) OVER history AS good_run_id, lag(started_at) OVER history AS good_start
    FROM {{_runs}}
    WHERE test_id IS NULL
    WINDOW history AS (PARTITION BY root_id, library_path ORDER BY started_at, run_id)
), outlook AS (
    SELECT *, coalesce(min(number) FILTER (passed) OVER rest, max(number) OVER rest + 1) - number AS n_failing_runs,
           min(started_at) FILTER (passed) OVER rest AS recovered_at
    FROM suites
    WINDOW rest AS (PARTITION BY root_id, library_path ORDER BY number DESC)
)
SELECT run_id, root_id, library_path, started_at, good_run_id,
       coalesce((
           SELECT list_sort(list(DISTINCT e.path))
           FROM {{_edits}} e
           WHERE e.root_id = o.root_id AND starts_with(e.path, o.library_path || '/')
             AND e.edited_at > o.good_start AND e.edited_at <= o.started_at
       ), []) AS suspects,
       n_failing_runs, recovered_at
FROM outlook o
WHERE follows_pass AND NOT passed
