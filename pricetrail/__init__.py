"""pricetrail: a Spark-native price tracker for marketplace listings.

Fetched pages become raw listing rows, which are cleaned into bronze, filtered
into silver, merged into a current state that remembers each listing's
previous price, and reported as new or repriced listings, in batch or
incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
