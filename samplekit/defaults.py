"""Default dates, sizes and thresholds for the income-validation programme."""

from datetime import date
from fractions import Fraction

from samplekit.functions.dates import Period

# Identity rows and monthly snapshots older than this are too stale to sample from.
SNAPSHOT_START_DATE = date(2026, 3, 1)

RECENT_USAGE = Period(date(2026, 1, 1), months=3)
LABEL_YEAR = 2025
LABEL_PERIOD = Period(date(LABEL_YEAR, 1, 1), months=12)
SCORING_PERIOD = Period(date(2025, 4, 1), months=12)

BRAND_TARGET = 25_000
SAMPLE_SIZE = 50_000
# A population smaller than its target is sampled at this rate rather than selected in full.
SMALL_POPULATION_RATE = Fraction(1, 5)
SEED = "draw-1"
AUDIT_SEED = "audit-1"

ADULT_AGE = 18
# A national id with more phone lines than this belongs to a dealer or is a placeholder.
MAX_PERSONAL_LINES = 10
MAX_MISSING_PCT = 5
LOW_MATCH_PCT = 40
HIGH_MATCH_PCT = 70
