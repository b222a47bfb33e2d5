"""Shot and play description patterns and court geometry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive description fragments that the player dashboard counts: two-point jump shots (only the lower-case "Jump shot" spelling), three-point shots,
# free throws and misses.
JUMP_SHOT = "Jump shot"
JUMP_SHOT_MADE = "Jump shot: Made"
THREE_POINT = "3pt Shot"
THREE_POINT_MADE = "3pt Shot: Made"
FREE_THROW = "Free Throw"
MISSED = "Missed"

# Event type codes of the play-by-play feed.
MADE_SHOT, MISSED_SHOT, FREE_THROW_EVENT, REBOUND, TURNOVER, FOUL = 1, 2, 3, 4, 5, 6
END_OF_PERIOD, INSTANT_REPLAY = 13, 18

# Court locations are in tenths of a foot around the rim.
UNITS_PER_FOOT = 10.0


def distance_ft(loc_x: Column, loc_y: Column) -> Column:
    """Distance from the rim in feet."""
    return F.sqrt(loc_x.cast("double") * loc_x + loc_y.cast("double") * loc_y) / UNITS_PER_FOOT


def contains(text: Column, fragment: str) -> Column:
    """Case-sensitive substring test; null text never matches."""
    return F.coalesce(text.contains(fragment), F.lit(False))


def is_field_goal(etype: Column) -> Column:
    return etype.isin(MADE_SHOT, MISSED_SHOT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
