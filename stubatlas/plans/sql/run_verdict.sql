SELECT run_id, root_id, library_path, test_id, started_at, passed FROM {{_runs}}
