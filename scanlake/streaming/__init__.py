"""Incremental and streaming loads that keep the cleaned tables current."""
