"""Key columns for joins and grouping. Every key includes ``root_id`` because workspaces are isolated."""

ROOT_KEY = ["root_id"]
FILE_KEY = ["root_id", "path"]
DEPENDENCY_KEY = ["root_id", "dep_path"]
EDGE_KEY = ["root_id", "path", "dep_path"]
LIBRARY_KEY = ["root_id", "library_path"]
TEST_KEY = ["root_id", "library_path", "test_id"]
# Identifies a file assigned to the coding assistant in one workflow launch.
ASSIGNMENT_KEY = ["launch_id", "root_id", "library_path", "rel_path"]
