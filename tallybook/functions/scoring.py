"""Cricket scoring rules as column expressions over a single ball."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tallybook.functions.numbers import or_zero, ratio

FIFTY = 50
CENTURY = 100
BALLS_PER_OVER = 6

# Sort key for balls within a match, and the key that identifies a ball across all matches.
BALL_ORDER = ("innings", "over_no", "ball_no")
BALL_POSITION = ("match_id", *BALL_ORDER)


def _is_extra(*extra_types: str) -> Column:
    return coalesce(col("extra_type").isin(*extra_types), lit(False))


def is_faced() -> Column:
    """Return whether the ball counts towards the batter's balls faced."""
    return ~_is_extra("wides", "penalty")


def is_legal() -> Column:
    """Return whether the ball counts as one of the over's six legal deliveries."""
    return ~_is_extra("wides", "noballs", "penalty")


def scored(*runs: int) -> Column:
    """Return whether ``batter_runs`` is one of the given values."""
    return col("batter_runs").isin(*runs)


def is_boundary() -> Column:
    """Return whether the batter hit a four or a six."""
    return scored(4, 6)


def is_striker_out() -> Column:
    """Return whether the striker, rather than the non-striker, was dismissed."""
    return col("player_out") == col("batter")


def is_wicket() -> Column:
    """Return whether a batter was dismissed; ``NA`` or a missing value means no dismissal."""
    return col("player_out") != "NA"


def team_runs() -> Column:
    """Return the runs added to the batting team's total, including extras."""
    return col("batter_runs").cast("long") + or_zero("extra_runs")


def runs_conceded() -> Column:
    """Return the runs charged to the bowler: runs off the bat, wides and no-balls."""
    bowler_extras = when(_is_extra("wides", "noballs"), col("extra_runs"))
    return col("batter_runs").cast("long") + or_zero(bowler_extras)


def opponent() -> Column:
    """Return the opponent of ``batting_team``, given the match's ``team1`` and ``team2``."""
    return when(col("team1") != col("batting_team"), col("team1")).otherwise(
        col("team2")
    )


def strike_rate(runs: Column, balls: Column) -> Column:
    """Return runs per hundred balls."""
    return ratio(100 * runs, balls)


def run_rate(runs: Column, legal_balls: Column) -> Column:
    """Return runs per over."""
    return ratio(BALLS_PER_OVER * runs, legal_balls)
