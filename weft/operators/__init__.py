"""Reusable DataFrame-to-DataFrame operators: text counts, joins, rankings, sorts."""
