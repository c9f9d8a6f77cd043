"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that load a warehouse create it in a new folder under ``spark.checkpoint.dir`` and return rows read back
from it. The folder lasts until the application ends. For a persistent warehouse, use :mod:`tremorlake.jobs`.

The ``sql`` folder has DuckDB reference implementations of most queries; the tests compare their results.
"""
