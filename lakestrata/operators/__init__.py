"""Relational operators shared by the jobs: dedup, quality, joins, merge, change data, policies, sketches."""
