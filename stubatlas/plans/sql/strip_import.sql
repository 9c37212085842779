SELECT root_id, path,
       if(len(kept) = 0, '', array_to_string(kept, chr(10))) AS content,
       coalesce(len(lines) - len(kept), 0) AS n_removed
FROM (
    SELECT DISTINCT root_id, path, lines,
           [line FOR line IN lines IF NOT regexp_full_match(line, 'from \.tensor import Tensor[ \t]*(#.*)?')] AS kept
    FROM (SELECT *, string_split(content, chr(10)) AS lines FROM source_files)
    WHERE NOT is_dir AND ends_with(path, '.py')
)
