SELECT *
FROM {{_edges}}
LEFT JOIN {{_victims}} USING (root_id, path)
