WITH RECURSIVE edges AS {{_edges}},
reach AS (
    FROM edges
    UNION
    SELECT r.root_id, r.path, e.dep_path FROM reach r JOIN edges e ON e.root_id = r.root_id AND e.path = r.dep_path
)
FROM reach
