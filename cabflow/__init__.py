"""cabflow: a Spark-native library for city taxi and for-hire trip records.

It lands monthly trip files in a partitioned lake, loads them into raw tables,
stages and conforms the taxi services, joins pickup and dropoff zones, and
builds a trip fact table, monthly revenue marts, reports and data checks.
Everything is expressed with the DataFrame API so that Catalyst plans it and
the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
