SELECT * FROM {{run_results}}
