SELECT launch_id, root_id, library_path, rel_path,
       CASE WHEN succeeded THEN 'done' WHEN number = 1 THEN 'retry' ELSE 'failed' END AS outcome,
       number::INTEGER AS attempts_used, attempt_id AS last_attempt_id, n_attempts - number AS extra_attempts
FROM {{_attempts}}
WHERE succeeded OR number = least(n_attempts, 2)
QUALIFY number = min(number) OVER (PARTITION BY launch_id, root_id, library_path, rel_path)
