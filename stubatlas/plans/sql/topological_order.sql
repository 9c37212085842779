WITH RECURSIVE marked AS {{break_cycles}},
chains AS (
    SELECT root_id, path, 0 AS length FROM module_nodes
    UNION
    SELECT e.root_id, e.path, length + 1
    FROM chains c JOIN marked e ON e.root_id = c.root_id AND e.dep_path = c.path AND dropped_in_round IS NULL
)
SELECT root_id, path, max(length) AS level,
       row_number() OVER (PARTITION BY root_id ORDER BY max(length), path) AS position,
       count(dropped_in_round) > 0 AS cycle_broken
FROM chains LEFT JOIN marked USING (root_id, path)
GROUP BY root_id, path
