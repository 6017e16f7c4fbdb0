"""Housing-market analytics on Spark, from raw pages and price messages to data marts, reports and models."""

__version__ = "0.1.0"
