"""Reusable relational steps: projections, filters, lookups, first-row-per-key, unions, merges."""
