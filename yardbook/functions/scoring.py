"""Point-per-reception (PPR) fantasy scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SKILL_POSITIONS = ["QB", "RB", "WR", "TE"]
# Hundredths of a point per unit. Integer arithmetic keeps sums and tie comparisons exact.
SCORING_RATES_X100 = {
    "pass_yd": 4,
    "pass_td": 400,
    "pass_int": -200,
    "rush_yd": 10,
    "rush_td": 600,
    "rec": 100,
    "rec_yd": 10,
    "rec_td": 600,
}


def fantasy_points_x100(**rate_overrides: int) -> Column:
    """Compute fantasy points times 100, with optional rate overrides. Null stats count as zero."""
    rates = SCORING_RATES_X100 | rate_overrides
    return F.expr(
        " + ".join(f"{rate} * coalesce({stat}, 0)" for stat, rate in rates.items())
    )


def is_skill_position() -> Column:
    """Check whether ``pos`` exactly matches one of the four ranked and modelled positions."""
    return F.col("pos").isin(SKILL_POSITIONS)
