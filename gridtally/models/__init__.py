"""Statistical models. Spark groups and aggregates the data, so NumPy's input per series is bounded by the date range."""
