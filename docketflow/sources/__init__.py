"""Reading and writing the case tables."""
