"""Reusable DataFrame operators: relational steps, checks, profiles, ranking and graphs."""
