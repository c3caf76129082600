"""cinerank: a Spark-native movie ratings and recommendation engine.

The package turns rating and behaviour events into popularity statistics,
per-category rankings, preference tables, matrix-factorisation models, item
similarities and real-time recommendations.  Every operator is a function
from DataFrames to DataFrames; only the jobs in ``cinerank.plans`` and
``cinerank.streaming`` trigger actions and write tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
