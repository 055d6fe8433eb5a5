"""contrail: a Spark-native flight-records warehouse.

The package cleans yearly raw flight extracts with differing layouts into one
canonical schema, stages them with code and type checks, loads a star
schema (one fact and three dimensions) year by year, and reports on delays,
distance, traffic and cancellations.  Every job is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst plans the work and the
same code runs on a laptop or a cluster.

Layout:

* ``functions``  - column expressions (clock text, delay labels, date parts,
  code maps, seeded random draws).
* ``operators``  - reusable DataFrame operators (column checks, code
  joins, dense row numbering, integer averages, key and type checks).
* ``sources``    - file scans with file positions, CSV and Parquet sinks,
  table layouts for staging and the warehouse, JDBC transfer.
* ``plans``      - the end-to-end jobs: cleaning, staging, warehouse loads,
  reports and data-quality checks.
* ``streaming``  - Structured Streaming versions of staging and of the
  monthly flights report.
"""

__version__ = "0.1.0"
