"""Joins, window functions and Python stages that stay balanced under key skew."""
