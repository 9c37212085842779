WITH RECURSIVE edges AS {{_edges}},
links AS (FROM edges UNION SELECT root_id, dep_path, path FROM edges),
tied AS (
    SELECT root_id, path, path AS origin FROM module_nodes
    UNION
    SELECT t.root_id, dep_path, origin FROM tied t JOIN links USING (root_id, path) WHERE dep_path > origin
)
SELECT root_id, path, min(origin) AS group_path, count(*) OVER (PARTITION BY root_id, min(origin)) AS group_size
FROM tied
GROUP BY root_id, path
