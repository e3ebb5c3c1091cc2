"""windsock: Spark jobs for keyed streams of weather observations.

The library polls a table of locations, validates the weather service's
nested answers into flat observations, publishes them as keyed messages,
counts them per city in tumbling windows with checkpointed state, and
turns the raw and the counted topics into a time-series point table with
retention, compaction and a line-protocol export.  Every transform is a
DataFrame -> DataFrame function shared between batch jobs and Structured
Streaming.
"""

__version__ = "0.1.0"
