SELECT DISTINCT e.*
FROM module_edges e
SEMI JOIN module_nodes near ON near.root_id = e.root_id AND near.path = e.path
SEMI JOIN module_nodes far ON far.root_id = e.root_id AND far.path = e.dep_path
