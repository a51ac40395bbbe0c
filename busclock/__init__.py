"""busclock: stop-to-stop bus travel times and fleet analytics on Spark.

The package turns raw bus-fleet feeds (GPS pings, dispatch sessions and keyed
JSON documents describing stops and routes) into typed tables, matched pings,
stop visits and travel times, plus a set of fleet, network and data-quality
reports. Every operator is a DataFrame -> DataFrame function, so a whole chain
is one lazy Spark plan; nothing is collected to the driver.

Sub-packages:

- ``functions``: column expressions (parsing, haversine, UTC calendar parts).
- ``sources``: feed typing, keyed-document parsing, table readers and sinks.
- ``operators``: reusable table operators (interval join, nearest stop,
  route edges, visit pairing, sequences, graphs, dimension merges).
- ``plans``: the jobs a user runs, each reading the raw feeds from a folder.
- ``streaming``: Structured Streaming versions of the ingest and visit jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
