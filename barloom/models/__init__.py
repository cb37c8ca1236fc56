"""Next-day price direction models: per-ticker random forests and market-wide MLlib models."""
