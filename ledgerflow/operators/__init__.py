"""Reusable relational steps of the jobs."""
