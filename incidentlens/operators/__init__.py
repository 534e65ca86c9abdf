"""Reusable DataFrame operators: cleaning, aggregates, ranking, trends,
distributions, joins against small tables, sketches, sampling and ordering."""
