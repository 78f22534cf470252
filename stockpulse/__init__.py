"""stockpulse: retail demand, stock and pricing analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, computed for all
products at once.  ``stockpulse.plans`` wires operators to the tables of a
store folder, ``stockpulse.streaming`` keeps stock and sales current from the
point-of-sale feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
