"""Schemas, URLs and thresholds shared across jobs."""

# The page URL for key K is BASE_URL + PAGE_PATH + K.
BASE_URL = "https://ratings.example.org"
PAGE_PATH = "/ein/"

# A key is an EIN: nine digits, stored as a string to preserve leading zeros.
KEY_PATTERN = r"\A[0-9]{9}\z"
KEY_HEADER = "EIN"

# Sentinel group number for registry rows with no parent group.
NO_GROUP = "0000"

# Default states to collect, unless a job overrides them.
HOME_STATES = ("MI", "GA")

# An organization is highly rated if its score, normally 0 to 100, is strictly above this.
HIGH_RATING_THRESHOLD = 80.0

# Profile table schema, in the format expected by `sources.tables.create_table`.
PROFILE_COLUMNS = {
    "ein": "TEXT UNIQUE",
    "name": "TEXT",
    "rating": "REAL",
    "categories": "TEXT",
    "website": "TEXT",
    "address": "TEXT",
    "phone": "TEXT",
    "mission": "TEXT",
    "review": "TEXT",
    "nonprofit_status": "TEXT",
}

# The nine fields parsed from an organization's page.
PROFILE_FIELDS = tuple(name for name in PROFILE_COLUMNS if name != "ein")

# One row per delivered response. `seq` is the arrival order; rows sharing a `seq` are duplicates.
CAPTURE_SCHEMA = "seq bigint, url string, fetched_at timestamp_ntz, status int, redirect_to string, html string"

# One row per delivered insert or delete call. Inserts and deletes share one `seq` counter.
WRITE_SCHEMA = (
    "seq bigint, called_at timestamp_ntz, on_conflict string, ein string, name string, "
    "rating double, categories string, website string, address string, phone string, "
    "mission string, review string, nonprofit_status string"
)
REMOVAL_SCHEMA = "seq bigint, called_at timestamp_ntz, ein string"
