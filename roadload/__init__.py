"""roadload: weigh-in-motion and road-deflection analytics on Spark.

Raw vehicle, sensor and force feeds (JSON lines) are parsed with declared
schemas, flattened into tyre-patch and waveform rows, deduplicated, checked
and joined into one row per vehicle and day. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans each job as a whole; storage stays at the edges.
"""

__version__ = "0.1.0"
