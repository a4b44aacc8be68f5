"""Column-level functions: every one returns a native Spark ``Column``."""
