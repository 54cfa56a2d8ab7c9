"""Column-to-Column helpers, evaluated inside Spark's generated code."""
