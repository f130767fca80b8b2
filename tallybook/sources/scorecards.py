"""Read the two scorecard CSV exports: deliveries (one row per ball) and matches."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallybook.sources import schemas
from tallybook.sources.csv_files import read_csv_by_header
from tallybook.sources.tables import literal_table

# Maps headers used by public ball-by-ball exports to canonical column names.
HEADER_ALIASES = {
    "id": "match_id",
    "date": "match_date",
    "overs": "over_no",
    "ballnumber": "ball_no",
    "non-striker": "non_striker",
    "batsman_run": "batter_runs",
    "extras_run": "extra_runs",
    "battingteam": "batting_team",
}
# Columns not required by the batting reports.
OPTIONAL_COLUMNS = (
    "innings",
    "non_striker",
    "bowler",
    "extra_runs",
    "bowler_wicket",
    "kind",
)
# Dismissal kinds credited to the bowler, used to derive ``bowler_wicket`` when it is missing.
BOWLER_DISMISSAL_KINDS = (
    "bowled",
    "caught",
    "caught and bowled",
    "hit wicket",
    "lbw",
    "stumped",
)

# Default mapping from franchise name to the short code shown in reports.
FRANCHISE_CODES = {
    "Chennai Super Kings": "CSK",
    "Deccan Chargers": "DC",
    "Delhi Capitals": "DC",
    "Delhi Daredevils": "DD",
    "Gujarat Lions": "GL",
    "Gujarat Titans": "GT",
    "Kings XI Punjab": "KXIP",
    "Kochi Tuskers Kerala": "KTK",
    "Kolkata Knight Riders": "KKR",
    "Lucknow Super Giants": "LSG",
    "Mumbai Indians": "MI",
    "Pune Warriors": "PW",
    "Punjab Kings": "PBKS",
    "Rajasthan Royals": "RR",
    "Rising Pune Supergiants": "RPS",
    "Royal Challengers Bangalore": "RCB",
    "Sunrisers Hyderabad": "SRH",
}


class Scorecards(NamedTuple):
    """Ball-by-ball deliveries and their matches."""

    deliveries: DataFrame
    matches: DataFrame


def open_scorecards(
    spark: SparkSession,
    deliveries_path: str,
    matches_path: str,
    multiline: bool = False,
    with_wickets: bool = False,
) -> Scorecards:
    """Read both exports and register the temp views ``ball_by_ball`` and ``match_list``.

    The views expose all columns. Set ``multiline`` if quoted values contain line breaks; this makes
    files unsplittable. Set ``with_wickets`` to require the columns that credit wickets to bowlers.
    """
    options = {
        "aliases": HEADER_ALIASES,
        "optional": OPTIONAL_COLUMNS,
        "multiline": multiline,
    }
    schema = schemas.build_schema(schemas.DELIVERIES, kind=schemas.STRING)
    deliveries = read_csv_by_header(spark, deliveries_path, schema, **options)
    missing = {
        f.name: lit(None).cast(f.dataType)
        for f in schema
        if f.name not in deliveries.columns
    }
    if with_wickets and (
        "bowler" in missing or {"bowler_wicket", "kind"} <= missing.keys()
    ):
        raise ValueError(
            f"{deliveries_path} needs the columns bowler, and bowler_wicket or kind"
        )
    is_bowler_wicket = coalesce(
        "bowler_wicket", col("kind").isin(*BOWLER_DISMISSAL_KINDS)
    )
    deliveries = deliveries.withColumns(missing).withColumn(
        "bowler_wicket", is_bowler_wicket
    )
    matches = read_csv_by_header(spark, matches_path, schemas.MATCHES, **options)
    deliveries.createOrReplaceTempView("ball_by_ball")
    matches.createOrReplaceTempView("match_list")
    return Scorecards(
        deliveries.select(schemas.DELIVERIES.names),
        matches.select(schemas.MATCHES.names),
    )


def franchise_codes(spark: SparkSession) -> DataFrame:
    """Return the built-in team codes as a lookup table."""
    return literal_table(spark, schemas.TEAM_CODES, FRANCHISE_CODES.items())
