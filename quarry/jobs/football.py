"""Football jobs over a folder holding ``plays_raw``, ``roster`` and
``team_seasons`` (``<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.operators import relational as R
from quarry.plans import builds, football
from quarry.schemas import PLAYS_RAW_COLUMNS
from quarry.session import prepare, work_dir
from quarry.sources.files import copy_table, read_csv_raw, read_table
from quarry.sources.sinks import materialize_table, materialize_view, write_partitioned


def land_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with every declared field as text."""
    raw = read_table(spark, data_dir, "plays_raw")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in PLAYS_RAW_COLUMNS])


def _staged(spark: SparkSession, data_dir: str):
    plays = football.stg_plays(football.plays_typed(land_plays(spark, data_dir)))
    players = football.stg_players(read_table(spark, data_dir, "roster"))
    teams = football.stg_teams(read_table(spark, data_dir, "team_seasons"))
    return plays, players, teams


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, _, teams = _staged(spark, data_dir)
    return football.fct_plays(plays, teams)


def plays_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw plays and store them partitioned by game date."""
    prepare(spark)
    typed = football.plays_typed(land_plays(spark, data_dir))
    return write_partitioned(typed, f"{work_dir(spark, 'plays_typed_load', data_dir)}/plays_typed",
                             football.PLAYS_PARTITION, football.PLAYS_CLUSTER)


def stg_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged plays published as a view."""
    prepare(spark)
    return materialize_view(_staged(spark, data_dir)[0], "stg_nfl__plays")


def stg_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged roster published as a view."""
    prepare(spark)
    return materialize_view(_staged(spark, data_dir)[1], "stg_nfl__players")


def stg_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged team seasons published as a view."""
    prepare(spark)
    return materialize_view(_staged(spark, data_dir)[2], "stg_nfl__teams")


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player dimension with its hashed key, stored and replaced."""
    prepare(spark)
    return materialize_table(football.dim_players(_staged(spark, data_dir)[1]),
                             f"{work_dir(spark, 'dim_players', data_dir)}/dim_players")


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimension with its hashed key, stored and replaced."""
    prepare(spark)
    return materialize_table(football.dim_teams(_staged(spark, data_dir)[2]),
                             f"{work_dir(spark, 'dim_teams', data_dir)}/dim_teams")


def fct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play fact stored by game date, clustered by season and teams."""
    prepare(spark)
    return write_partitioned(_fact(spark, data_dir),
                             f"{work_dir(spark, 'fct_plays', data_dir)}/fct_plays",
                             "game_date", football.FACT_CLUSTER)


def team_season_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive season totals per team, stored and replaced."""
    prepare(spark)
    return materialize_table(football.team_season_performance(_fact(spark, data_dir)),
                             f"{work_dir(spark, 'team_season_performance', data_dir)}/mart")


def quarterback_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season passing totals for passers with at least 50 attempts for a team."""
    prepare(spark)
    plays, players, teams = _staged(spark, data_dir)
    fact = football.fct_plays(plays, teams)
    return materialize_table(football.quarterback_season(fact, football.dim_players(players), 50),
                             f"{work_dir(spark, 'quarterback_season', data_dir)}/mart")


def weekly_play_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly offensive totals per team and play type, stored by week."""
    prepare(spark)
    return write_partitioned(football.weekly_play_trends(_fact(spark, data_dir)),
                             f"{work_dir(spark, 'weekly_play_trends', data_dir)}/mart",
                             football.WEEKLY_PARTITION, football.WEEKLY_CLUSTER)


def rusher_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season rushing totals per ball carrier and team."""
    prepare(spark)
    plays, players, teams = _staged(spark, data_dir)
    return football.rusher_season(football.fct_plays(plays, teams), football.dim_players(players))


def team_game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and offense: plays, attempts, yards, touchdowns, turnovers, EPA."""
    prepare(spark)
    return football.team_game_summary(_fact(spark, data_dir))


def duplicate_plays_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (game_id, play_id) of the play fact found more than once."""
    prepare(spark)
    return football.duplicate_plays(_fact(spark, data_dir))


def plays_in_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plays whose play type is exactly pass or run."""
    prepare(spark)
    raw = read_table(spark, data_dir, "plays_raw")
    return R.in_list(raw, "play_type", ["pass", "run"]).select(
        "game_id", "play_id", "play_type", "posteam", "desc")


def plays_unexpected_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged play types outside the accepted list, with their counts."""
    prepare(spark)
    return football.unexpected_play_types(_staged(spark, data_dir)[0])


def football_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the football flow with its checks; row counts of its seven stored tables.

    Exports hold NULL game ids and repeated plays, so failing checks are logged and block
    no table.
    """
    prepare(spark)
    result = builds.football_marts_build(
        land_plays(spark, data_dir), read_table(spark, data_dir, "roster"),
        read_table(spark, data_dir, "team_seasons"), work_dir(spark, "football_marts_build", data_dir),
        stop_on_failure=False)
    return result.row_counts(spark)


def football_checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check of sources, staging, dimensions, fact and marts.

    The whole flow is stored once as plain tables (without stopping on
    failures) and the checks read the stored tables, so no model is computed
    twice.
    """
    prepare(spark)
    result = builds.football_marts_build(
        land_plays(spark, data_dir), read_table(spark, data_dir, "roster"),
        read_table(spark, data_dir, "team_seasons"),
        work_dir(spark, "football_checks_report", data_dir), stop_on_failure=False, partitioned=False)
    return result.check_frame(spark)


PLAYER_NAME_CHECKS = [Q.not_null("name"), Q.unique("name"), Q.positive("player_count"), Q.not_empty()]


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season wins, losses, points and division rank of every team."""
    prepare(spark)
    plays, _, teams = _staged(spark, data_dir)
    return football.season_standings(plays, football.dim_teams(teams))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per game of every team and season, corrected for its opponents."""
    prepare(spark)
    return football.team_ratings(_staged(spark, data_dir)[0])


def game_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game's drives with their plays, yards, touchdowns and turnovers."""
    prepare(spark)
    return football.game_drives(_staged(spark, data_dir)[0])


def plays_from_csv(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Land a play-by-play CSV export as an all-text table, replacing the last landing."""
    prepare(spark)
    return materialize_table(read_csv_raw(spark, csv_path, PLAYS_RAW_COLUMNS), table)


def player_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the roster into the working store, count players per name and
    store the counts; the four declared checks are evaluated on the result."""
    prepare(spark)
    root = work_dir(spark, "player_name_counts", data_dir)
    players = copy_table(spark, "parquet", f"{root}/players", path=f"{data_dir.rstrip('/')}/roster.parquet")
    counts = players.groupBy(F.col("displayName").alias("name")).agg(
        F.count(F.lit(1)).alias("player_count"))
    stored = materialize_table(counts, f"{root}/player_stats")
    Q.check_report(stored, PLAYER_NAME_CHECKS, asset="player_stats").write.mode("overwrite").parquet(
        f"{root}/checks")
    return stored


def receiver_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season receiving totals per targeted receiver and team."""
    prepare(spark)
    plays, players, teams = _staged(spark, data_dir)
    return football.receiver_season(football.fct_plays(plays, teams), football.dim_players(players))
