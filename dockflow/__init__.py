"""dockflow: Spark analytics for docked bike-share systems.

The package turns landed JSON station feeds into a partitioned fact store
(station_status, stations, status_report) and answers the questions a
bike-share dashboard asks of it: system-wide availability, per-station
activity, idle / full / empty stations, typical weekly patterns, hourly
departures and arrivals, and the live station board for a map.

Layout:

- ``dockflow.sources``   typed table scans, the landing-folder reader, the
  fact store and the JSON / CSV sinks.
- ``dockflow.functions`` column expressions shared by the operators.
- ``dockflow.operators`` pure ``DataFrame -> DataFrame`` operators.
- ``dockflow.plans``     runnable jobs that read a folder of tables, compose
  operators and write results, plus the ingest pipeline.
- ``dockflow.streaming`` Structured Streaming ingest, dedup and live board.
"""

__version__ = "0.1.0"
