"""dockpulse: bike-station run-out and page-view analytics on Spark DataFrames.

The package is split the way a Spark job is built:

* ``functions`` – column expressions (run-out test, time parsing, slot labels);
* ``sources`` / ``sinks`` – reading tables and raw delimited lines, writing text;
* ``operators`` – generic DataFrame operators (counts, arg-max, gaps and islands);
* ``plans`` – the station and page-view reports built from those operators;
* ``streaming`` – Structured Streaming jobs over arriving files.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
