"""DataFrame operators: projections, rows, types, nested data, joins, versions, statistics, graphs."""
