"""Structured Streaming jobs. Each processes all available data, stops, and can be restarted."""
