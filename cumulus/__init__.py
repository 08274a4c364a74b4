"""cumulus: Spark-native analytics for panels of cumulative counts.

A panel holds cumulative counts reported over time by parent regions (states)
and by the units inside them (counties, colleges, correctional facilities).
The library loads and validates the raw deliveries, keeps a current panel of
revised reports, derives shares, rates and daily changes, reports and ranks,
builds a labelled per-state feature table and compares ten families of binary
classifier on it. Everything is a DataFrame or MLlib job; only model-sized
results ever reach the driver.
"""

__version__ = "0.1.0"
