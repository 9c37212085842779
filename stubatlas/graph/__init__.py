"""Graph operators that process the graphs of all workspaces at once.

A graph within the per-task size limit is processed in a single task after one shuffle. Larger graphs are partitioned
into task-sized blocks that exchange boundary values through shuffles until convergence. Both strategies are exact.
"""
