-- A victim's tangle is what it reaches, and is reached by, without passing a smaller path.
WITH RECURSIVE edges AS {{_edges}},
ahead(root_id, origin, node) AS (
    SELECT root_id, path, dep_path FROM edges WHERE dep_path >= path
    UNION
    SELECT a.root_id, origin, dep_path
    FROM ahead a JOIN edges e ON e.root_id = a.root_id AND path = node AND dep_path >= origin
), behind(root_id, origin, node) AS (
    SELECT root_id, dep_path, path FROM edges WHERE path >= dep_path
    UNION
    SELECT b.root_id, origin, path
    FROM behind b JOIN edges e ON e.root_id = b.root_id AND dep_path = node AND path >= origin
)
SELECT root_id, node AS path, count(*)::INTEGER AS dropped_in_round
FROM (FROM ahead INTERSECT FROM behind)
GROUP BY ALL
HAVING bool_or(origin = node)
