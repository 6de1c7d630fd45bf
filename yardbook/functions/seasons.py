"""Season calendar expressions based on the ``season``, ``week_no`` and ``playoffs`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The regular season grew from 17 weeks to 18 in this year.
FIRST_LONG_SEASON = 2021


def playoff_week_offset() -> Column:
    """Return the week offset: the regular season's length for playoff rows, otherwise 0."""
    regular_weeks = F.when(F.col("season") < FIRST_LONG_SEASON, 17).otherwise(18)
    return F.when(F.col("playoffs"), regular_weeks).otherwise(0)


def saved_week() -> Column:
    """Return the continuous week number, with playoff weeks following the regular season."""
    return F.col("week_no") + playoff_week_offset()


def season_type() -> Column:
    """Return the season type code used in URLs: 1 for the regular season, 3 for the playoffs."""
    return F.when(F.col("playoffs"), 3).otherwise(1)


def was_played() -> Column:
    """Return false for regular-season week 18 in seasons that had only 17 weeks."""
    return (
        F.col("playoffs")
        | (F.col("week_no") != 18)
        | (F.col("season") >= FIRST_LONG_SEASON)
    )
