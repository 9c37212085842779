"""Native column expressions for paths, module names, parsed definitions, test run output and timestamps."""
