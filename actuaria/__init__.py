"""Spark-native insurance portfolio analytics.

Cleans raw policy and claim feeds, builds the one-row-per-policy master table and
computes portfolio reports, pricing, severity fits, reserves, outlier treatment,
scaling, encoding, features and imputation as distributed DataFrame jobs.
"""

__version__ = "0.1.0"
