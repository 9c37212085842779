SELECT *
FROM {{library_files}}
SEMI JOIN {{exclude_names}} USING (root_id, path)
SEMI JOIN {{exclude_dirs}} USING (root_id, path)
WHERE ends_with(path, '.py')
