SELECT run_id, summary FROM {{run_results}}
