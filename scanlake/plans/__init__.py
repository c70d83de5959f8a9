"""The cleaning pipeline and the queries built on it."""
