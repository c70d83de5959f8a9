"""Column expressions used by the pipeline and the queries."""
