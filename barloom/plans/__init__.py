"""Jobs that read from feeds and the warehouse, chain operators and write the results."""
