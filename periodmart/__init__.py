"""periodmart: Spark-native warehousing of periodically published CSV statistics.

The library turns monthly files whose headers drift over time into checked data
marts and dashboard-ready results. Everything runs as Spark DataFrame plans:

* ``sources``    read the held files and their lines, align columns by header name,
                 list folders and publish tables.
* ``functions``  column expressions shared by many operators (period parsing,
                 whole-number reading, header-name normalisation, labels).
* ``operators``  general building blocks: filters, unpivots, snapshots, edge
                 building, time roll-ups, data checks and link discovery.
* ``plans``      the emergency-department warehouse expressed with those blocks:
                 staging, dimension, facts, flows, dashboard queries and audits.
* ``streaming``  Structured Streaming jobs that ingest files as they land and keep
                 alerts current across restarts.
"""

__version__ = "0.1.0"
