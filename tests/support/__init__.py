"""Test helpers: input builders, row comparisons and pure-Python reference implementations of the loaders."""
