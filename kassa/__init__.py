"""kassa: retail sales analytics on Spark.

Receipts from shops and orders from a web store arrive as files and as message
logs.  The library profiles and prepares those tables, publishes them as JSON
messages, parses the messages back with Structured Streaming, joins orders to
the customer file and keeps running sales totals, and writes the results to
files, relational tables and keyed stores.  Every job is a composition of
DataFrame operators, so Catalyst plans the scans, joins and shuffles.
"""

__version__ = "0.1.0"
