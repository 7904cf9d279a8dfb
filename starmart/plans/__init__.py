"""Load plans for creating, refreshing and appending to the warehouse, and for processing the cube."""
