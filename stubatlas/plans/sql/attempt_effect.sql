SELECT attempt_id, root_id, library_path, earlier.run_id AS before_run_id, later.run_id AS after_run_id,
       CASE WHEN earlier IS NULL OR later IS NULL THEN 'unknown'
            WHEN earlier.passed THEN if(later.passed, 'still_passing', 'broke')
            ELSE if(later.passed, 'fixed', 'still_failing') END AS effect
FROM (
    SELECT attempt_id, a.root_id, a.library_path,
           max(run) FILTER (run.started_at < a.started_at) AS earlier,
           min(run) FILTER (run.started_at >= greatest(a.started_at, a.ended_at)) AS later
    FROM {{_attempts}} a
    LEFT JOIN (
        SELECT root_id, library_path, struct_pack(started_at, run_id, passed) AS run
        FROM {{_runs}}
        WHERE test_id IS NULL
    ) USING (root_id, library_path)
    GROUP BY ALL
)
