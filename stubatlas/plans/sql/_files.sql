SELECT DISTINCT root_id, path, string_split(path, '/') AS parts
FROM source_files
WHERE NOT is_dir
