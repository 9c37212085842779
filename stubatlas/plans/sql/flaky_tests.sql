WITH history AS (
    SELECT *, exit_code <> lag(exit_code) OVER same_test AS is_flip, lag(started_at) OVER same_test AS previous_start
    FROM {{_runs}}
    WHERE test_id IS NOT NULL AND exit_code IN (0, 1)
    WINDOW same_test AS (PARTITION BY root_id, library_path, test_id ORDER BY started_at, run_id)
), judged AS (
    SELECT *, EXISTS (
        FROM {{_edits}} e
        WHERE e.root_id = h.root_id AND starts_with(e.path, h.library_path || '/')
          AND e.edited_at > h.previous_start AND e.edited_at <= h.started_at
    ) AS is_explained
    FROM history h
)
SELECT root_id, library_path, test_id, count(*) AS n_runs, count(*) FILTER (is_flip) AS n_flips,
       count(*) FILTER (is_flip AND NOT is_explained) AS n_unexplained
FROM judged
GROUP BY ALL
HAVING n_unexplained > 0
