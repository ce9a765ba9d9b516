"""Analytics for docked bike-sharing data on Spark.

Crawled station pages become typed snapshots; bikes leaving stations become
rentals; hourly rentals become features for two demand models per station;
the models' disagreement recommends where more bikes are needed.
"""

__version__ = "0.1.0"
