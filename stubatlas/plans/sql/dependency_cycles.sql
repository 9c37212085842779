WITH pairs AS {{_reach}}
SELECT a.root_id, a.path, min(a.dep_path) AS component, count(*) AS component_size
FROM pairs a
JOIN pairs b ON b.root_id = a.root_id AND b.path = a.dep_path AND b.dep_path = a.path
GROUP BY ALL
