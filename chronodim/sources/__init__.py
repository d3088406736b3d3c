"""Typed schemas, table reads and writes, and delivered-file parsing."""
