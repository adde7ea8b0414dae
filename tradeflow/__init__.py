"""tradeflow: trade-flow analytics for seafood consumption data on Spark DataFrames.

The package turns a large table of annual producer -> exporter -> consumer flows into
consistent annual series, export shares and period means, splits coarsely labelled flows
down a taxonomic hierarchy in proportion to landed tonnes, scores producers and consumers
by extinction risk, and returns rankings, time series and flow networks as DataFrames.

Every function takes and returns ``pyspark.sql.DataFrame`` objects and uses built-in
Spark expressions, so Catalyst can push filters into the Parquet scan, prune columns and
plan partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
