"""tidemark: market tick analytics on Spark.

Trades and best bid/ask quotes are decoded from archives, history pages and live feeds,
deduplicated, stored by UTC day in Parquet, and turned into bars, as-of enriched trades,
trailing features, cost-aware labels and walk-forward evaluations of trading signals.
Every operator is a DataFrame -> DataFrame function that covers all symbols and days in
one Spark plan.
"""

__version__ = "0.1.0"

from tidemark.runtime import ship_with_tasks

ship_with_tasks(__name__)
