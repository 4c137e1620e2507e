"""moundkit: baseball pitch and game-schedule analytics on Spark.

Two job families share this package:

* game ingestion — weekly schedule responses are flattened into one JSON
  message per game, published to a game topic, read back, validated and
  merged into a current-state games table;
* pitch modelling — every pitch is labelled with a run value, compared with
  its pitcher's primary fastball, and fed to a boosted-tree regressor whose
  predictions and model are written per weekly run.

Everything is expressed as DataFrame / Spark SQL / Spark ML / Structured
Streaming operations so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
