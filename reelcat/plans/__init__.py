"""Whole jobs over a folder of tables, and the scheduled daily pipeline."""
