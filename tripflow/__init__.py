"""tripflow: trip-record analytics on Spark DataFrames.

The package turns raw taxi-trip text into typed rows once, then answers
questions about it (mean duration per start hour, the fastest trips with their
vendors, data-quality profiles, pickup hot spots) with plain DataFrame plans
that Catalyst can prune, push down and run in parallel.  Around those jobs it
offers the readers, writers, table layouts, SQL views, text and streaming
operators a data team needs to feed and publish them.

Sub-packages:

* ``functions`` -- ``Column -> Column`` building blocks (parsing, time, geometry, text).
* ``sources`` / ``sinks`` -- file, table and database readers and writers.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` steps (top-k, lookups, counts).
* ``plans`` -- the end-to-end jobs and reports built from those steps.
* ``streaming`` -- Structured Streaming jobs over folders of text files.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
