"""Runnable jobs over a data root: read the stored tables, apply operators, write outputs.

Each function takes a SparkSession and the folder that holds the tables, so a
scheduler can call it by name. Functions that only compute return a lazy
DataFrame; jobs that also write say so in their docstring.
"""
