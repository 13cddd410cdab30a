"""tidemark: recurring-revenue analytics on Apache Spark.

The library turns the raw feeds of a subscription business (customers,
subscriptions, contracts, billing events, product telemetry, support tickets and
payment attempts) into a customer-month fact table and the revenue, retention,
risk and data-quality tables derived from it.  Every operator is a function from
DataFrames to a DataFrame, expressed with Spark's built-in DataFrame API so that
Catalyst can prune, push down and plan it for cluster-scale data.
"""

__version__ = "0.1.0"
