"""Column expressions for dates, nested lists and text keys."""
