"""Analyses implemented as DataFrame transformations, independent of the data source."""
