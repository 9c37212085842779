"""I/O for declared tables, scratch storage, upsert tables and source code directories."""
