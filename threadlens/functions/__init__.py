"""Column-level building blocks: JSON, text and time functions."""
