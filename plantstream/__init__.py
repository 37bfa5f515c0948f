"""Sensor analytics on Spark: validated sensor events, sliding-window series and
statistics, deviation counts, JSON messages and Pearson correlation matrices.

Every function takes and returns Spark DataFrames; the same operators serve
tables and, where Spark allows, streams.
"""

__version__ = "0.1.0"
