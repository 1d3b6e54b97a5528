"""stockroom: catalog analytics on Spark.

Loads catalog record data (books, sales, songs, products), types it by fixed
schemas with a quarantine for records that do not conform, replays an ordered
product change log, and writes the catalog reports as JSON.  Every step is a
DataFrame plan, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
