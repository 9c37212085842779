SELECT root_id, path, timezone('UTC', edited_at) AS edited_at
FROM file_edits
