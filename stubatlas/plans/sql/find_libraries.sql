SELECT *
FROM {{library_dirs}}
WHERE NOT list_has_any(string_split(library_path, '/'), ['.venv', 'venv', 'env', '.env', 'site-packages'])
