"""tiervault: subscription revenue on Spark.

Subscription events land as JSON Lines files. An incremental stream appends them to a raw
event table and logs the files it committed; a refresh folds each user's latest event into a
type-2 tier history; a report prices the current subscribers per tier; checks reconcile the
layers. Every step is a DataFrame plan, so Catalyst and adaptive execution choose the
physical strategy.

Subpackages:

- ``functions``: column expressions (event dates, tier prices, JSON line parsing).
- ``sources``: table layout, snapshot folders with completion markers, landing files.
- ``operators``: DataFrame-to-DataFrame steps (latest event, type-2 refresh, history
  analytics, revenue, quality checks, landing profiles).
- ``streaming``: Structured Streaming jobs (landing ingest, per-file refresh, dedup).
- ``plans``: whole jobs over a lake folder, each ``(spark, lake_dir) -> DataFrame``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
