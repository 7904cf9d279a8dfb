"""Domain-agnostic DataFrame operators for joins, ordering, constraints and grouping."""
