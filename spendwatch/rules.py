"""Thresholds and labels shared across jobs."""

# Loading
MINIMUM_AMOUNT = 1
DEFAULT_FISCAL_YEAR = 2023
FEED_SOURCE = "award feed"
SAMPLE_SOURCE = "award feed (trial)"

# Synthetic anomaly labels
VALUE_OUTLIER = "value_outlier_lognormal"
VENDOR_DUPLICATE = "vendor_duplicate_perturbation"

# Detection
SEED = 42
ZSCORE_THRESHOLD = 3.0
DEFAULT_CONTAMINATION = 0.05
CURRENT_VERSION = "v1.0"
PREVIOUS_VERSION = "v0.9"

# Calendar day-of-year range for the last month of the fiscal year. Not adjusted for leap years.
YEAREND_DAYS = (243, 273)

# Review
ACTIONABLE = "actionable"
NOT_ACTIONABLE = "not_actionable"
PENDING = "pending"
VERDICTS = (ACTIONABLE, NOT_ACTIONABLE, PENDING)
ACTIONABILITY_TARGET_PCT = 85
AUDIT_RESULTS = ("success", "denied", "error")
