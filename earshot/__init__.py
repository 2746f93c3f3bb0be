"""earshot: podcast listening analytics on Spark.

Raw playback events, a user catalogue and an episode catalogue are cleaned, deduplicated,
grouped into listening sessions and turned into a small star schema (two dimensions, a session
fact and a daily user activity mart). Reports, data-quality checks, incremental refreshes and
streaming jobs are built on top, all with built-in DataFrame operations.

Subpackages:

* ``earshot.sources``   -- declared raw schemas, readers, table stores and named views
* ``earshot.functions`` -- Column-level rules: parsing, exact rounding, metrics, categories
* ``earshot.operators`` -- DataFrame -> DataFrame steps: staging, sessions, marts, reports,
  checks, incremental maintenance, approximate statistics
* ``earshot.plans``     -- end-to-end jobs that read raw tables from a folder
* ``earshot.streaming`` -- Structured Streaming versions of the event jobs
"""

from earshot.config import Clock, DEFAULT_CLOCK

__all__ = ["Clock", "DEFAULT_CLOCK"]
