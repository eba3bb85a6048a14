"""marketlens: commerce analytics on Spark.

Daily hotel sales, visit and guest-survey reports, a retail customer feature
table with behaviour scoring, customer segmentation, look-alike scoring and
price-elasticity recommendations, all written as DataFrame jobs.
"""

__all__ = ["session", "tables"]
