"""Display strings built from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def location_label(city: Column, country: Column) -> Column:
    """'city, country' as the run summary names a location."""
    return F.concat(city, F.lit(", "), country)


def variable_title(name: Column, unit: Column) -> Column:
    """'name (unit)' as the dashboard shows a variable."""
    return F.concat(name, F.lit(" ("), unit, F.lit(")"))
