"""DataFrame-to-DataFrame operators: filters, joins, aggregates, windows, orderings."""
