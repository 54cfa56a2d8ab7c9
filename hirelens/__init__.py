"""hirelens: hiring-funnel analytics, data-quality checks and offer tamper evidence on Spark.

Every operator is a pure function from DataFrames to a DataFrame, so it composes
into one Catalyst plan. Only the modules in ``hirelens.sources`` and the jobs in
``hirelens.plans`` and ``hirelens.streaming`` write anything.
"""

__version__ = "0.1.0"
