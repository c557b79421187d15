"""Shared constants for the weather provider's data and the delay model's features."""

# Maps each provider measure code to the description and unit stored in the category dimension.
MEASURES = {
    "PTY": ("RainType", "0no1rain2rainSnow3snow5rainDrop6blowRainSnow7blowSnow"),
    "REH": ("Humidity", "%"),
    "RN1": ("1HourRainfall", "mm"),
    "T1H": ("Temperature", "Celsius"),
    "UUU": ("WindSpeedEastWest", "m/s"),
    "VEC": ("WindDirection", "deg"),
    "VVV": ("WindSpeedSouthNorth", "m/s"),
    "WSD": ("WindSpeed", "m/s"),
}
KNOWN_CODES = tuple(MEASURES)
MEASURE_COLUMNS = tuple(code.lower() for code in KNOWN_CODES)

# Observation timestamps are in local time, which has a fixed UTC offset (no DST).
UTC_OFFSET_HOURS = 9

# The hourly jobs start this many minutes past the hour.
SCHEDULE_MINUTE = 10

# The hourly feature job reads the run's own hour plus this many preceding hours.
LOOKBACK_HOURS = 2

# Placeholder district, city and address for grid cells missing from the site list.
UNKNOWN = "UNKNOWN"

GRID_CELL_KEY = ("nx", "ny")
PLACE_ATTRIBUTES = ("admin_district_code", "city", "sub_address")
OBSERVATION_KEY = ("observed_at", "nx", "ny", "category_code")

# The model's features, in feature vector order, and its label.
MODEL_MEASURES = ("pty", "reh", "rn1", "t1h", "wsd")
CALENDAR_FEATURES = (
    "day",
    "hour",
    "sin_hour",
    "cos_hour",
    "is_weekend",
    "day_of_week_encoded",
)
LAG_FEATURES = ("pty_lag1", "pty_lag2", "delay_hours_lag1", "delay_hours_lag2")
PREDICTORS = (*MODEL_MEASURES, *CALENDAR_FEATURES, *LAG_FEATURES)
LABEL = "delay_hours"
LOG_LABEL = "delay_hours_log"

# The same features and label, in the feature table's column order.
FEATURE_VALUE_COLUMNS = (*CALENDAR_FEATURES, *MODEL_MEASURES, *LAG_FEATURES, LABEL)
