SELECT attempt_id, run_id, root_id, library_path, rel_path, passed
FROM {{_attempts}} a
JOIN {{_runs}} r USING (root_id, library_path)
WHERE succeeded AND test_id IS NULL AND r.started_at BETWEEN a.ended_at AND a.ended_at + INTERVAL 1 HOUR
