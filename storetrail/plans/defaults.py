"""Default share and time ranges used by the plans."""

SHARE = "quillmere-retail"

# Time range covered by the raw files.
RAW_START = "2024-12-31"
RAW_HOURS = 48

# Time range covered by the access records, with the model training cutoff and forecast horizon.
REPORT_START = "2024-12-16"
REPORT_DAYS = 14
TRAIN_BEFORE = "2024-12-26"
FORECAST_HOURS = 72

# Objects last modified before this date may be classified as cold.
COLD_BEFORE = "2024-11-30"
