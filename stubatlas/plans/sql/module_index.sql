SELECT root_id, fqn, max(path) AS path, count(*) AS n_paths
FROM {{module_name}}
GROUP BY root_id, fqn
