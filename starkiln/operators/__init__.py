"""Domain-agnostic DataFrame transformations that take column names as parameters."""
