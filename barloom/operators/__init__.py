"""DataFrame-to-DataFrame transforms over all tickers at once. They do not write to storage."""
