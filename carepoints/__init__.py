"""carepoints: pay-for-performance point scoring on Spark.

Service lines from a hospital system are scored against a rate card of
points per item. The package produces per-doctor statements, subtotals,
coverage and data-quality reports, and maintains the tables behind them
(catalog imports, audited point edits, work groups, department tags and
patient records) as batch and streaming Spark jobs.

Layout:

* ``sources``   - reading and writing tables with declared schemas.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - pure DataFrame transformations, one per report or change.
* ``plans``     - runnable jobs: read tables from a folder, run operators,
  publish outputs together.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
