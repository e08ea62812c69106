"""Column names, column groups and shared constants for incident records."""

ROW_ID = "_id"
EVENT_ID = "eventid"

# Columns used in the analysis: key, measures, time, location, group, method, target, weapon.
ANALYSIS_COLUMNS = (
    "eventid",
    "nkill",
    "nwound",
    "success",
    "propvalue",
    "iyear",
    "imonth",
    "iday",
    "country_txt",
    "region_txt",
    "provstate",
    "city",
    "latitude",
    "longitude",
    "gname",
    "gsubname",
    "attacktype1_txt",
    "suicide",
    "targtype1_txt",
    "corp1",
    "target1",
    "weaptype1_txt",
    "weapsubtype1_txt",
)

# Source records also have three editorial columns, which are dropped during cleaning.
SOURCE_DATA_COLUMNS = (*ANALYSIS_COLUMNS, "note", "reported_by", "review_flag")

# Analysis columns grouped by their data type after cleaning.
INTEGER_COLUMNS = ("nkill", "nwound", "success", "iyear", "imonth", "iday")
DECIMAL_COLUMNS = ("propvalue", "latitude", "longitude")
NUMERIC_COLUMNS = tuple(
    c for c in ANALYSIS_COLUMNS if c in INTEGER_COLUMNS + DECIMAL_COLUMNS
)
TEXT_COLUMNS = tuple(c for c in ANALYSIS_COLUMNS if c not in NUMERIC_COLUMNS)

MEASURES = ("nkill", "nwound", "success", "propvalue")

# Attributes too granular to use as model features.
DETAIL_COLUMNS = (
    "region_txt",
    "provstate",
    "city",
    "latitude",
    "longitude",
    "gsubname",
    "corp1",
    "target1",
    "weapsubtype1_txt",
)

# Labels for unattributed values, the long-tail bucket in share reports, and the two outcomes.
UNKNOWN_LABEL = "Unknown"
OTHERS_LABEL = "Otros"
SUCCESS_LABEL = "Exitoso"
FAILURE_LABEL = "Fallido"

# Default random seed for all splits, resampling and models.
SEED = 1234
