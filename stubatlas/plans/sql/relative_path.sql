SELECT root_id, path, library_path, rel_path
FROM {{library_files}}
QUALIFY library_path = min(library_path) OVER (PARTITION BY root_id, path)
