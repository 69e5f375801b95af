"""cardwise: RFM and ABC customer segmentation of loyalty-card receipts on Spark.

Every operator is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
scan and plans the shuffles; see the README for the full list.
"""

__version__ = "0.1.0"
