SELECT root_id, library_path, run_id, started_at, summary, passed,
       max(started_at) FILTER (passed) OVER same_library AS last_passed_at
FROM {{run_results}}
WHERE test_id IS NULL
WINDOW same_library AS (PARTITION BY root_id, library_path)
QUALIFY row_number() OVER (same_library ORDER BY started_at DESC, run_id DESC) = 1
