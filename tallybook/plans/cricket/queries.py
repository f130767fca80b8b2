"""Entry points that run the cricket reports on the tables in a data directory.

Jobs that write output do so under ``output_dir``, or in a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.plans.cricket import (
    careers,
    centuries,
    feed,
    head_to_head,
    leaderboards,
    models,
    players,
    ratings,
    results,
    scorecard,
    season_reports,
)
from tallybook.sources.scorecards import Scorecards
from tallybook.sources.scratch import scratch_path
from tallybook.sources.season_store import SeasonStore
from tallybook.sources.tables import read_table, read_tables


def _read_scorecards(spark: SparkSession, data_dir: str) -> Scorecards:
    return Scorecards(*read_tables(spark, data_dir, "deliveries", "cricket_matches"))


def innings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard, with one row per batter and match."""
    return scorecard.innings_summary(*_read_scorecards(spark, data_dir))


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling scorecard, with one row per bowler and match."""
    return scorecard.bowling_scorecard(*_read_scorecards(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per season with its totals and its leading batter and bowler."""
    return season_reports.season_summary(*_read_scorecards(spark, data_dir))


def batting_leaderboard_all_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full batting leaderboard for every season."""
    return leaderboards.batting_leaderboard(*_read_scorecards(spark, data_dir))


def most_sixes_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 batters by sixes in each season, including ties."""
    return leaderboards.boundary_leaders(*_read_scorecards(spark, data_dir), "sixes")


def most_fours_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 batters by fours in each season, including ties."""
    return leaderboards.boundary_leaders(*_read_scorecards(spark, data_dir), "fours")


def most_wickets_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full bowling leaderboard for every season."""
    return leaderboards.bowling_leaderboard(*_read_scorecards(spark, data_dir))


def fastest_centuries_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's centuries by the number of balls taken."""
    team_codes = read_table(spark, data_dir, "team_codes")
    return centuries.fastest_centuries(*_read_scorecards(spark, data_dir), team_codes)


def innings_milestone_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the balls each batter took to reach 50, 100 and 150 runs in a match."""
    return centuries.milestone_race(read_table(spark, data_dir, "deliveries"))


def career_batting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics per season, with cumulative career statistics."""
    return careers.career_summary(*_read_scorecards(spark, data_dir))


def career_milestone_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by the number of balls taken to reach career run milestones."""
    return careers.career_milestone_race(*_read_scorecards(spark, data_dir))


def season_leader_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season's leading run scorer after each match day."""
    return careers.season_leader_timeline(*_read_scorecards(spark, data_dir))


def batter_form_and_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's recent form and streak of fifties after every match."""
    return careers.form_and_streaks(*_read_scorecards(spark, data_dir))


def batter_vs_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics against each opposing team."""
    team_codes = read_table(spark, data_dir, "team_codes")
    return head_to_head.batter_vs_opponent(
        *_read_scorecards(spark, data_dir), team_codes
    )


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head statistics for every batter-bowler matchup."""
    return head_to_head.batter_bowler_matchups(
        read_table(spark, data_dir, "deliveries")
    )


def batting_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partnerships within each season, with each player's contribution."""
    return head_to_head.partnerships(*_read_scorecards(spark, data_dir))


def over_by_over_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running score of every innings after each over."""
    return results.over_by_over_progress(read_table(spark, data_dir, "deliveries"))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's totals and winner from its deliveries."""
    return results.match_results(*_read_scorecards(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's team standings, with points and net run rate."""
    return results.season_standings(*_read_scorecards(spark, data_dir))


def venue_scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring statistics per venue for the opening, middle and closing overs."""
    return results.venue_scoring_profile(*_read_scorecards(spark, data_dir))


def delivery_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the delivery feed for each match."""
    return feed.audit_feed(*_read_scorecards(spark, data_dir))


def ball_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV lines as typed deliveries, quarantine invalid ones and return one row per line."""
    lines = read_table(spark, data_dir, "ball_csv_lines")
    deliveries, quarantined = feed.load_ball_lines(
        lines, output_dir or scratch_path(spark)
    )
    return deliveries.unionByName(
        quarantined.select("line_id", "status"), allowMissingColumns=True
    )


def delivery_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the scorers' corrected and late-arriving records into the deliveries table."""
    deliveries, lines = read_tables(spark, data_dir, "deliveries", "ball_csv_lines")
    return feed.merge_corrections(deliveries, lines, output_dir or scratch_path(spark))


def season_report_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the batting totals of corrected seasons; the first run does a full load."""
    output_dir = output_dir or scratch_path(spark)
    deliveries, matches = _read_scorecards(spark, data_dir)
    store = SeasonStore(
        spark, f"{output_dir}/batting_totals", season_reports.BATTING_TOTALS_SCHEMA
    )
    if not store.season_folders():
        store.replace_all(season_reports.batting_totals(deliveries, matches))
    corrections, _ = feed.load_ball_lines(
        read_table(spark, data_dir, "ball_csv_lines"), output_dir
    )
    years = season_reports.refresh_batting_totals(
        store, deliveries, matches, corrections
    )
    return store.read().withColumn("rewritten", col("season_year").isin(years))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team ratings adjusted for opponent strength."""
    return ratings.fit_team_strengths(read_table(spark, data_dir, "deliveries"))


def player_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opponent-adjusted scoring rates for batters and bowlers."""
    return ratings.fit_adjusted_player_rates(read_table(spark, data_dir, "deliveries"))


def player_duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all players with PageRank over the boundaries they hit and the wickets they took."""
    return ratings.compute_duel_pagerank(read_table(spark, data_dir, "deliveries"))


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probability after each over of chases since 2020, training on earlier seasons."""
    return models.chase_win_probability(*_read_scorecards(spark, data_dir))


def innings_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast first-innings totals since 2020 at the midpoint, training on earlier seasons."""
    return models.forecast_innings_totals(*_read_scorecards(spark, data_dir))


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four styles by their dot-ball and boundary rates."""
    return models.cluster_batter_styles(read_table(spark, data_dir, "deliveries"))


def player_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name variant in each team to a player identity."""
    return players.resolve_names(*_read_scorecards(spark, data_dir))


def resolved_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting totals after merging name variants and disambiguating shared names."""
    return players.resolved_career_totals(*_read_scorecards(spark, data_dir))


def approx_season_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and matchup counts, per season and cumulatively."""
    return players.estimate_season_players(*_read_scorecards(spark, data_dir))
