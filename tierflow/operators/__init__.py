"""Domain-independent DataFrame operators, all designed to handle skewed keys."""
