WITH checked AS (
    SELECT *, count(*) AS n_copies,
           strlen(path) > 1024 OR contains(path, chr(0)) OR list_bool_or(
               [part IN ('', '.', '..') OR strlen(part) > 255 FOR part IN string_split(path, '/')]
           ) AS is_bad
    FROM source_files
    GROUP BY ALL
)
SELECT root_id, path, 'bad_path' AS problem, n_copies FROM checked WHERE is_bad
UNION ALL
SELECT root_id, path, 'file_is_folder', n_copies FROM checked c
WHERE NOT is_dir AND EXISTS (
    FROM checked below WHERE below.root_id = c.root_id AND NOT below.is_bad AND starts_with(below.path, c.path || '/')
)
UNION ALL
SELECT root_id, path, 'directory_with_content', n_copies FROM checked WHERE is_dir AND content IS NOT NULL
UNION ALL
SELECT root_id, path, if(content IS NULL, 'no_content_no_error', 'content_and_error'), n_copies FROM checked
WHERE NOT is_dir AND (content IS NULL) = (read_error IS NULL)
