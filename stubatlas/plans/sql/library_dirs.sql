SELECT DISTINCT root_id, array_to_string(parts[1:place - 1], '/') AS library_path, parts[place - 1] AS library
FROM (
    SELECT root_id, is_dir, parts, generate_subscripts(parts, 1) AS place
    FROM (SELECT root_id, is_dir, string_split(path, '/') AS parts FROM source_files)
)
WHERE place > 1 AND parts[place] = 'tests' AND (is_dir OR place < len(parts)) AND library_path <> ''
