"""lakeforge: Spark jobs that turn raw landing data into trustworthy tables.

Subpackages:

* ``sources``   - readers, writers, named tables and storage layout rewrites.
* ``functions`` - column expressions (time zones, text cleanup, JSON paths).
* ``operators`` - DataFrame-to-DataFrame building blocks: quality rules,
  change capture, dedup, joins, ranking, model metrics, data generation.
* ``streaming`` - incremental file ingestion and stream-maintained tables.
* ``plans``     - end-to-end jobs that bind operators to concrete tables.
"""

__version__ = "0.1.0"
