"""Spark-native analytics for daily weather-station data.

The package ingests raw station observations and the fixed-width station
list, profiles their quality and coverage, builds rolling, lag and seasonal
features per station-day, labels droughts, floods, heatwaves and cold spells,
and trains, evaluates and applies event classifiers, on tables or streams.

Layout:

* ``tempest.sources``   -- readers and writers (CSV, fixed-width text, Parquet, JSON reports)
* ``tempest.functions`` -- column expressions shared by the operators
* ``tempest.operators`` -- DataFrame -> DataFrame building blocks
* ``tempest.plans``     -- end-to-end jobs over a folder of input tables
* ``tempest.streaming`` -- Structured Streaming variants of ingestion, summaries and scoring
"""

__version__ = "0.1.0"
