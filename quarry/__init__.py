"""quarry: batch and streaming analytics on Spark for incident feeds, trade bars,
n-gram counts, song metadata and mail archives.

Every job is a composition of DataFrame operators, so Catalyst plans the scans,
shuffles and joins. Modules:

- ``quarry.sources``   -- typed readers, validation and quarantine of raw tables
- ``quarry.functions`` -- column expressions (parsing, calendar parts, flags, statistics)
- ``quarry.operators`` -- reusable DataFrame operators (aggregates, ranking, correlation,
  tests, graph components, windows, models)
- ``quarry.plans``     -- the end-to-end queries, one function per result table
- ``quarry.streaming`` -- incremental versions of the ingest and panel jobs
"""

__version__ = "0.1.0"
