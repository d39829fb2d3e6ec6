"""Chat-transcript ingestion and analytics on Apache Spark.

The package reads support-chat replies landed from a vendor's chats endpoint
(or the vendor's raw export), types and enriches them, keeps a date-partitioned
chat table current through full, incremental, manual and streaming loads, and
reports daily activity. Every step is a DataFrame plan, so Catalyst prunes
columns and partitions and the work spreads over the cluster.
"""

__all__ = ["schemas"]
