"""tillsight: retail purchase analytics on Apache Spark.

The library loads raw purchase data (Parquet tables, uploaded CSV files, a change
feed), profiles and cleans it, derives the analysis features (age quartile band,
purchase frequency in days, loyalty tier) and answers the business and dashboard
questions over the cleaned table. Every operator is a function from DataFrame to
DataFrame built on the DataFrame API, so the same code runs on one laptop or on a
cluster.
"""

__version__ = "0.1.0"
