"""obralens: Spark jobs for monitoring a public-investment project portfolio.

The library turns the raw project feeds (active list, closed list and the
progress-tracking form) into bronze, silver and gold tables, profiles their
data quality, classifies free-text problem reports, measures how far spending
runs ahead of physical progress, and publishes a validated star schema with
the reports a dashboard needs.

Layout:

* ``functions``  - Column expressions (text cleaning, parsing, bands, keys).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``sources``    - readers and writers (feeds, CSV deliveries, layers).
* ``plans``      - the layered jobs and one entry point per published table.
* ``streaming``  - incremental ingest of CSV deliveries.
"""

__version__ = "0.1.0"
