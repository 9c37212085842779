SELECT DISTINCT *, NULL::BIGINT AS edit_id
FROM source_files ANTI JOIN file_edits USING (root_id, path)
UNION ALL
SELECT root_id, path, false, content, read_error, edit_id
FROM file_edits
QUALIFY row_number() OVER (PARTITION BY root_id, path ORDER BY edited_at DESC, edit_id DESC) = 1 AND NOT is_delete
