"""DataFrame-to-DataFrame jobs on the case tables."""
