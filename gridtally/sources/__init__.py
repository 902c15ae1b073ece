"""Data sources: stored feeds, landed CSV files and workbooks, JSON responses, and the upstream API."""
