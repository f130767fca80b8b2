"""Streaming cricket statistics. Deliveries are deduplicated on all columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, struct

from tallybook.functions import scoring
from tallybook.functions.scoring import BALL_ORDER, CENTURY
from tallybook.operators.race import find_threshold_crossings
from tallybook.operators.ranking import rank_with_ties
from tallybook.plans.cricket.scorecard import (
    BATTER_INNINGS_KEY,
    aggregate_player_matches,
    join_matches,
)
from tallybook.sources.schemas import DELIVERIES, INT, LONG, STRING, build_schema
from tallybook.sources.scratch import materialize
from tallybook.streaming.job import StreamJob
from tallybook.streaming.once import (
    add_to_totals,
    append_unseen,
    open_history_table,
    open_live_table,
)

SEASON_TOTALS_SCHEMA = build_schema(
    season_year=INT, player=STRING, runs=LONG, fours=LONG, sixes=LONG, wickets=LONG
)
CENTURY_ALERTS_SCHEMA = build_schema(
    match_id=LONG,
    batter=STRING,
    balls_to_century=LONG,
    innings=INT,
    over_no=INT,
    ball_no=INT,
    runs=LONG,
)


def season_leaderboard(
    deliveries_df: DataFrame, matches_df: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain ``season_totals``: runs, fours, sixes and wickets per season and player."""
    spark = deliveries_df.sparkSession
    history_table = open_history_table(spark, f"{output_dir}/counted_balls", DELIVERIES)
    totals_table = open_live_table(
        spark,
        f"{output_dir}/season_totals",
        SEASON_TOTALS_SCHEMA,
        ["season_year", "player"],
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = history_table.read(
            batch_df.select("match_id").distinct(), before=label
        )
        new_deliveries_df = append_unseen(
            history_table, batch_df, existing_df, "match_id", label
        )
        add_to_totals(
            totals_table,
            join_matches(aggregate_player_matches(new_deliveries_df), matches_df),
            label,
        )

    def read_leaderboard() -> DataFrame:
        ranked_df = rank_with_ties(totals_table.read(), ["season_year"], "runs")
        return ranked_df.withColumnRenamed("pos", "runs_pos")

    return StreamJob(
        deliveries_df,
        write_batch,
        read_leaderboard,
        f"{output_dir}/checkpoints/season_totals",
    )


def century_alerts(deliveries_df: DataFrame, output_dir: str) -> StreamJob:
    """Write centuries to ``century_alerts`` and update them when deliveries arrive late.

    Each batch recomputes only the affected batter innings and upserts only the changed alerts. An
    alert that is no longer valid is retracted by setting its non-key columns to null.
    """
    spark = deliveries_df.sparkSession
    history_table = open_history_table(spark, f"{output_dir}/faced_balls", DELIVERIES)
    alerts_table = open_live_table(
        spark, f"{output_dir}/century_alerts", CENTURY_ALERTS_SCHEMA, BATTER_INNINGS_KEY
    )
    stats = struct(
        *(
            name
            for name in CENTURY_ALERTS_SCHEMA.names
            if name not in BATTER_INNINGS_KEY
        )
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = batch_df.filter(scoring.is_faced())
        existing_df = materialize(
            history_table.read(
                batch_df.select(BATTER_INNINGS_KEY).distinct(), before=label
            )
        )
        new_deliveries_df = append_unseen(
            history_table, batch_df, existing_df, "match_id", label
        )
        full_innings_df = new_deliveries_df.unionByName(existing_df)
        affected_keys_df = full_innings_df.select(BATTER_INNINGS_KEY).distinct()
        current_df = _find_centuries(full_innings_df).select(
            *BATTER_INNINGS_KEY, stats.alias("now")
        )
        previous_df = alerts_table.read(affected_keys_df, before=label).select(
            *BATTER_INNINGS_KEY, stats.alias("earlier")
        )
        changed_df = current_df.join(previous_df, BATTER_INNINGS_KEY, "full").filter(
            ~equal_null("now", "earlier")
        )
        alerts_table.put(changed_df.select(*BATTER_INNINGS_KEY, "now.*"), label)

    def read_active_alerts() -> DataFrame:
        return alerts_table.read().filter(col("runs").isNotNull())

    return StreamJob(
        deliveries_df,
        write_batch,
        read_active_alerts,
        f"{output_dir}/checkpoints/century_alerts",
    )


def _find_centuries(balls_faced_df: DataFrame) -> DataFrame:
    crossings_df = find_threshold_crossings(
        balls_faced_df, BATTER_INNINGS_KEY, BALL_ORDER, "batter_runs", [CENTURY]
    )
    return crossings_df.withColumnsRenamed(
        {"events_taken": "balls_to_century", "final_total": "runs"}
    )
