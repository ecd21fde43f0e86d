"""Defaults shared by the jobs: calendar range, lookback, broadcast bounds."""

from __future__ import annotations

import datetime as dt

# Calendar dimension range: every fact date must fall inside it.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# The daily refresh re-loads the last LOOKBACK_DAYS + 1 days.
DEFAULT_LOOKBACK_DAYS = 7

# First day requested when a load names no start.
DEFAULT_SINCE = dt.date(2020, 1, 1)

# Largest row count for which a dimension is broadcast; larger sides are
# shuffled instead (sort-merge join, re-planned by AQE at run time).
BROADCAST_MAX_ROWS = 500_000

# Display labels of the four variable categories on the dashboard.
CATEGORY_LABELS = {
    "temperature": "Temperature",
    "precipitation": "Precipitation",
    "wind": "Wind",
    "radiation": "Radiation",
}
