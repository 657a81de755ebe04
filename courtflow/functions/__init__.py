"""Column expressions for parsing play text, sides and ids. None of them triggers a shuffle."""
