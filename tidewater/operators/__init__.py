"""Relational operators: projections, filters, joins, aggregates and ranking."""
