SELECT root_id, path
FROM {{_files}}
WHERE NOT ends_with(path, '.egg-info')
  AND parts[-1] NOT IN ('build', 'dist', '__pycache__', 'venv', '.venv', 'env', '.env')
