"""The warehouse model: nine dimensions and three facts, and how each is built from the source tables."""
