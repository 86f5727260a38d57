"""Data tests, schema contracts, freshness grading and load checks."""
