"""triplake: taxi-trip lake, warehouse loads, models, data tests and ride streams on Spark.

The package is a set of functions from DataFrames to DataFrames (``operators``,
``functions``), readers and writers at the edges (``sources``), whole jobs that
take a Spark session and an input folder (``plans``), and Structured Streaming
jobs over ride message topics (``streaming``).
"""

__all__ = ["schemas", "session"]
