"""Data quality jobs that detect source data that would violate warehouse constraints or distort totals."""
