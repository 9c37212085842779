SELECT a.launch_id, a.root_id, a.library_path, a.rel_path, outcome AS state, last_attempt_id,
       exit_code AS last_exit_code
FROM {{attempt_outcomes}}
JOIN {{_attempts}} a ON attempt_id = last_attempt_id
WHERE outcome <> 'done'
