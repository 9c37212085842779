SELECT f.root_id, library_path, path, substr(path, length(library_path) + 2) AS rel_path
FROM {{_files}} f
JOIN {{find_libraries}} l ON l.root_id = f.root_id AND starts_with(path, library_path || '/')
