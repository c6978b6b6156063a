"""Ascentry: ingest and monitor a network of weather-balloon stations on Apache Spark.

A *launch* is one balloon ascent, keyed by ``(station, obs_time)``; a *level* is one reading
within a launch. A *cycle* is the 00 or 12 UTC hour in which stations are expected to launch, a
*band* is a pressure range and a *window* is a lookback period such as ``7d``. The *roster* lists
the stations to load, and a *pull* is the data that one ingest run received for one station.
"""

__version__ = "0.1.0"
