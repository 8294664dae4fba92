"""Registration-panel analytics on Spark.

Turns monthly registration counts per maker and vehicle category into a
quarterly panel and computes growth, market share, concentration, rankings,
comparisons and exports from it. Every operator is a lazy DataFrame
transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
