WITH direct AS (FROM {{_edges}} WHERE path <> dep_path),
chained AS (FROM {{_reach}} WHERE path <> dep_path)
SELECT root_id, path,
       (SELECT count(*) FROM direct e WHERE e.root_id = n.root_id AND e.path = n.path) AS n_direct_dependencies,
       (SELECT count(*) FROM direct e WHERE e.root_id = n.root_id AND e.dep_path = n.path) AS n_direct_dependents,
       (SELECT count(*) FROM chained e WHERE e.root_id = n.root_id AND e.path = n.path) AS n_dependencies,
       (SELECT count(*) FROM chained e WHERE e.root_id = n.root_id AND e.dep_path = n.path) AS n_dependents
FROM (SELECT DISTINCT * FROM module_nodes) n
