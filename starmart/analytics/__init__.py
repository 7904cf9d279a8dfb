"""Approximate aggregations, driver analysis and lightweight models over the fact tables."""
