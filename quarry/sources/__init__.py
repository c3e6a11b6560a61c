"""Typed inputs, raw-line parsing, text readers and writers."""
