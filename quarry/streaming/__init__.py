"""Analyses maintained over a stream of arriving files."""
