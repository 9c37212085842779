SELECT root_id, path, replace(left(path, -3), '/', '.') AS fqn
FROM {{_files}}
WHERE ends_with(path, '.py')
