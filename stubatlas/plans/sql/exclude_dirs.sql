SELECT root_id, path
FROM {{_files}}
WHERE NOT list_has_any(parts, ['build', 'dist', '__pycache__', 'venv', '.venv', 'env', '.env'])
