"""Models of outage risk and size, fitted with Spark MLlib on the county-day feature table."""
