"""Structured Streaming versions of the hours totals and the employee dimension.

Deliveries land as Parquet files in a landing folder; each stream reads that folder with the
declared schema and keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off without losing or repeating rows. ``run_available`` processes whatever has landed and
stops, which suits a job scheduled after each delivery.
"""
