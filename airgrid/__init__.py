"""airgrid: Spark DataFrame operators and jobs for hourly multi-site sensor data.

The library turns raw long-form hourly readings (air quality and weather) into
per-site hourly panels, checks coverage and removes faulty data, profiles the
panels, builds lag and calendar features, fits one model per site and scores
stored forecasts.  Every job is a lazy DataFrame plan; nothing is collected to
the Spark driver except small per-site statistics.
"""

__version__ = "0.1.0"
