"""Readers and writers: landing folders, the store, JSON, CSV and catalog tables."""
