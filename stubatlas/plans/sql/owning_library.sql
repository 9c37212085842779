SELECT root_id, path, library_path, string_split(library_path, '/')[-1] AS library, rel_path,
       count(*) OVER same_file AS n_libraries
FROM {{python_files}}
WINDOW same_file AS (PARTITION BY root_id, path)
QUALIFY library_path = min(library_path) OVER same_file
