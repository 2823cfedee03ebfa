"""Reusable table operators: ranking, statistics and vector scoring."""
