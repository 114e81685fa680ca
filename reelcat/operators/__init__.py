"""Transforms over landed pages, credits, the store and the graph."""
