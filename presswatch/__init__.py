"""presswatch: measure how the world's news media cover an actor, on Spark.

The library ingests the news feed's event exports and mention files (zipped,
tab-separated, one pair every 15 minutes), attributes every web mention to its
publisher's country, and computes mention counts and mean tone per day, per
country and over sliding windows.  Results come back as DataFrames, partitioned
tables, JSON Lines and the nested payload a world-map client reads.

Layout:

- ``functions``  column expressions (dates, tones, countries, labels, lines)
- ``sources``    feed tables, zipped archives, the publisher CSV, table sinks
- ``operators``  filters, joins, aggregations and analytic (window) steps
- ``plans``      end-to-end jobs built from the operators
- ``streaming``  the same jobs over files as they arrive
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
