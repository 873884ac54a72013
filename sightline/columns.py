"""Column names, schemas and limits shared by every job.

A detection is one sighting of an object by a camera. The sensor feed carries
the same kind of event under its own column names; the location table maps a
location id to a free-text description.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Detection feed.
LOCATION = "geographical_location_oid"
CAMERA = "video_camera_oid"
DETECTION = "detection_oid"
ITEM = "item_name"
TIMESTAMP = "timestamp_detected"

DETECTION_COLUMNS = (LOCATION, CAMERA, DETECTION, ITEM, TIMESTAMP)
# The four integer columns; a missing value in them reads as 0 in the ranking job.
ID_COLUMNS = (LOCATION, CAMERA, DETECTION, TIMESTAMP)

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField(LOCATION, T.LongType(), True),
        T.StructField(CAMERA, T.LongType(), True),
        T.StructField(DETECTION, T.LongType(), True),
        T.StructField(ITEM, T.StringType(), True),
        T.StructField(TIMESTAMP, T.LongType(), True),
    ]
)

# Location reference table.
LOCATION_NAME = "geographical_location"
LOCATION_COLUMNS = (LOCATION, LOCATION_NAME)

# Ranking output: the location id is written under the name of the description column.
RANK = "item_rank"
COUNT = "item_count"
RANKING_COLUMNS = (LOCATION_NAME, RANK, ITEM)

# Non-camera sensor feed, and how its columns map onto the detection schema.
SITE = "site_oid"
SENSOR = "sensor_oid"
TRACK = "track_oid"
LABEL = "object_label"
OBSERVED_AT = "observed_at_ms"
SENSOR_KIND = "sensor_kind"
CONFIDENCE = "confidence"
SENSOR_COLUMNS = (SITE, SENSOR, TRACK, LABEL, OBSERVED_AT, SENSOR_KIND, CONFIDENCE)
SENSOR_SCHEMA = T.StructType(
    [
        T.StructField(SITE, T.LongType(), True),
        T.StructField(SENSOR, T.LongType(), True),
        T.StructField(TRACK, T.LongType(), True),
        T.StructField(LABEL, T.StringType(), True),
        T.StructField(OBSERVED_AT, T.LongType(), True),
        T.StructField(SENSOR_KIND, T.StringType(), True),
        T.StructField(CONFIDENCE, T.DoubleType(), True),
    ]
)
SENSOR_TO_DETECTION = {
    SITE: LOCATION,
    SENSOR: CAMERA,
    TRACK: DETECTION,
    LABEL: ITEM,
    OBSERVED_AT: TIMESTAMP,
}

# Length limits of the source schema (characters); the stored type does not enforce them.
ITEM_NAME_LIMIT = 5000
LOCATION_NAME_LIMIT = 500

# Placeholder description for a location id whose names are all missing.
MISSING_NAME_PREFIX = "get location unique ID is "

# Tracking window of the upstream detector: sightings closer than this chain into one session.
SESSION_GAP_MS = 300_000

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
