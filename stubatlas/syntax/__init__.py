"""Helpers that look at one file inside a task. The code is parsed, never imported or run."""
