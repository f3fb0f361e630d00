"""Fixed vocabularies of the hourly sensor files.

These values must match the delivered files exactly (spelling, spaces and
order), so they are kept together here as plain text.
"""

from __future__ import annotations

# Parameter names exactly as delivered (note the trailing space of relative
# humidity), in output column order, with the column each one becomes.
PARAMETERS: list[tuple[str, str]] = [
    ("Wind Direction - Resultant", "wind_dir"),
    ("Wind Speed - Resultant", "wind_speed"),
    ("Outdoor Temperature", "temperature"),
    ("Barometric pressure", "pressure"),
    ("Relative Humidity ", "rel_hum"),
    ("Dew Point", "dew_point"),
    ("PM2.5 - Local Conditions", "pm25"),
    ("Ozone", "ozone"),
    ("Nitrogen dioxide (NO2)", "no2"),
    ("Carbon monoxide", "co"),
    ("Sulfur dioxide", "so2"),
    ("PM10 Total 0-10um STP", "pm10"),
    ("Acceptable PM2.5 AQI & Speciation Mass", "pm25_nonref"),
    ("Sulfate PM2.5 LC", "sulfate"),
    ("Total Nitrate PM2.5 LC", "nitrate"),
]
PARAMETER_NAMES = [name for name, _ in PARAMETERS]
PARAMETER_COLUMNS = [column for _, column in PARAMETERS]

# File group token -> parameter columns that group delivers.
GROUP_COLUMNS: dict[str, list[str]] = {
    "WIND": ["wind_dir", "wind_speed"],
    "TEMP": ["temperature"],
    "PRESS": ["pressure"],
    "RH_DP": ["rel_hum", "dew_point"],
    "88101": ["pm25"],
    "44201": ["ozone"],
    "42602": ["no2"],
    "42101": ["co"],
    "42401": ["so2"],
    "81102": ["pm10"],
    "88502": ["pm25_nonref"],
    "SPEC": ["sulfate", "nitrate"],
}

# The four weather groups and the column each weather value comes from.
WEATHER_GROUPS = ["WIND", "TEMP", "PRESS", "RH_DP"]
WEATHER_COLUMNS = ["wind_dir", "wind_speed", "temperature", "pressure", "rel_hum"]
WEATHER_SOURCE = {
    "wind_dir": "WIND",
    "wind_speed": "WIND",
    "temperature": "TEMP",
    "pressure": "PRESS",
    "rel_hum": "RH_DP",
    "dew_point": "RH_DP",
}

# Pollutant group token -> (modelled value column, every column that must be present).
POLLUTANTS: list[tuple[str, str, list[str]]] = [
    ("88101", "pm25", ["pm25"]),
    ("88502", "pm25_nonref", ["pm25_nonref"]),
    ("81102", "pm10", ["pm10"]),
    ("SPEC", "nitrate", ["sulfate", "nitrate"]),
    ("44201", "ozone", ["ozone"]),
    ("42401", "so2", ["so2"]),
    ("42101", "co", ["co"]),
    ("42602", "no2", ["no2"]),
]
POLLUTANT_GROUPS = [token for token, _, _ in POLLUTANTS]

# Measurement label of each file group token; other tokens keep their own text.
MEASUREMENT_LABELS: dict[str, str] = {
    "44201": "Ozone",
    "42401": "SO2",
    "42101": "CO",
    "42602": "NO2",
    "88101": "PM2.5/FEM Mass",
    "88502": "PM2.5 non FRM/FEM Mass",
    "81102": "PM10 Mass",
    "SPEC": "PM2.5 Speciation",
    "RH": "RelHumPress",
}

# Group tags that a download request may name, with their member measurements.
GROUP_TAGS: dict[str, list[str]] = {
    "CRITERIA_GASES": ["Ozone", "SO2", "CO", "NO2"],
    "PARTICULATES": ["PM2.5/FEM Mass", "PM2.5 non FRM/FEM Mass", "PM10 Mass", "PM2.5 Speciation"],
    "WEATHER": ["WIND", "TEMP", "PRESS", "RelHumPress"],
    "TPL": ["HAPS", "VOCS", "NONOxNoy", "LEAD"],
}
DEFAULT_REQUEST = ["CRITERIA_GASES", "PARTICULATES", "WEATHER"]

# Default download window and the public file host.
FIRST_YEAR = 2010
LAST_YEAR = 2017
FILE_BASE_URL = "https://airfiles.example.invalid/files/"

# Cleaning thresholds of the weather table (after unit conversion).
MIN_PRESSURE_PA = 72500.0
MAX_WIND_SPEED = 92.5
KNOT_IN_MS = 0.5144

# A site-year of one file group is covered when it has more hourly rows than this
# (90% of the hours of a year).
MIN_COVERAGE_ROWS = 7888
