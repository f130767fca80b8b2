"""Jobs that read the deliveries and matches CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybook.plans.cricket.centuries import classic_century_report
from tallybook.plans.cricket.leaderboards import classic_batting_leaderboard
from tallybook.plans.cricket.season_reports import (
    HONOURS_SCHEMA,
    HONOURS_INPUT_COLUMNS,
    season_honours,
)
from tallybook.sources.csv_profile import open_inferred
from tallybook.sources.scorecards import franchise_codes, open_scorecards
from tallybook.sources.scratch import materialize
from tallybook.sources.season_store import SeasonStore

PREVIEW_ROWS = 20


def report_centuries(
    spark: SparkSession,
    deliveries_path: str,
    matches_path: str,
    year: int,
    team_codes: DataFrame | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Preview and return the classic century report for a calendar year."""
    deliveries, matches = open_scorecards(
        spark, deliveries_path, matches_path, multiline
    )
    if team_codes is None:
        team_codes = franchise_codes(spark)
    report = materialize(classic_century_report(deliveries, matches, team_codes, year))
    report.orderBy("pos").show(PREVIEW_ROWS)
    return report


def report_season_batting(
    spark: SparkSession,
    deliveries_path: str,
    matches_path: str,
    season: str,
    multiline: bool = False,
) -> DataFrame:
    """Preview and return the classic batting leaderboard for a season label."""
    deliveries, matches = open_scorecards(
        spark, deliveries_path, matches_path, multiline
    )
    report = materialize(classic_batting_leaderboard(deliveries, matches, season))
    report.orderBy("season_year", "pos").show(PREVIEW_ROWS)
    return report


def export_season_reports(
    spark: SparkSession,
    deliveries_path: str,
    matches_path: str,
    output_dir: str,
    multiline: bool = False,
) -> SeasonStore:
    """Write each season's four rankings as CSV, overwriting any export in ``output_dir``."""
    paths = deliveries_path, matches_path
    deliveries, matches = open_scorecards(spark, *paths, multiline, with_wickets=True)
    # The rankings scan these few columns three times, which is cheaper than reparsing the CSV.
    deliveries = materialize(deliveries.select(*HONOURS_INPUT_COLUMNS))
    store = SeasonStore(spark, output_dir, HONOURS_SCHEMA, split_by=["report"])
    store.replace_all(season_honours(deliveries, matches))
    return store


def profile_exports(
    spark: SparkSession,
    deliveries_path: str,
    matches_path: str,
    multiline: bool = False,
) -> DataFrame:
    """Infer the schemas of both exports and profile each column's type, nulls and range.

    Also registers the typed data as the temp views ``deliveries`` and ``cricket_matches``.
    """

    def register_and_profile(view_name: str, path: str) -> DataFrame:
        inferred = open_inferred(spark, path, multiline)
        inferred.rows.createOrReplaceTempView(view_name)
        return inferred.profile.select(lit(view_name).alias("relation_name"), "*")

    return register_and_profile("deliveries", deliveries_path).union(
        register_and_profile("cricket_matches", matches_path)
    )
