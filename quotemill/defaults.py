"""Default job settings."""

# Date filters for each job. Patterns are SQL LIKE patterns matched against the date string.
MONITOR_DATES = "%2024-01%"
INGEST_DATES = "%2023-06-2%"
TRAINING_DATES = "%2023-06%"
JOIN_DAY = "2024-01-11"

# Consumer groups under which the monitor and ingest jobs commit their quote topic offsets.
MONITOR_GROUP = "monitor"
INGEST_GROUP = "ingest"

# Closing-price model hyperparameters: number of selected features, elastic-net penalty and L1 ratio.
FEATURE_COUNT = 1
PENALTY = 0.3
L1_RATIO = 0.8

# Number of rows shown when previewing a collection.
PREVIEW_ROWS = 5
