SELECT root_id, library_path, library, coalesce(n_runs, 0) AS n_runs, run_id, started_at, summary,
       CASE passed WHEN true THEN 'passed' WHEN false THEN 'failed' ELSE 'not_run' END AS verdict
FROM {{find_libraries}}
LEFT JOIN {{stream_library_status}} USING (root_id, library_path)
LEFT JOIN (
    SELECT root_id, library_path, count(*) AS n_runs FROM {{_runs}} WHERE test_id IS NULL GROUP BY ALL
) USING (root_id, library_path)
