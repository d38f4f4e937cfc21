"""DataFrame operators: keyed reductions, loads into tables, and graph search."""
