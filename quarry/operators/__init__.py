"""Generic DataFrame operators: projections, joins, aggregates, windows and checks."""
