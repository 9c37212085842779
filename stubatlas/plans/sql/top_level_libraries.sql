SELECT root_id, library_path
FROM {{find_libraries}}
WHERE NOT contains(library_path, '/')
