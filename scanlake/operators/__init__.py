"""General relational operators and distributed order statistics."""
