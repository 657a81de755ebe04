"""Domain-independent distributed algorithms."""
