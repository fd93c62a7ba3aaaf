"""Football play-by-play models: typed load, staging, dimensions, play fact
and season / game / weekly marts.

The play fact joins the team-season dimension twice (offense and defense).
Team seasons are a small fixed table, so both joins broadcast it after a size
check and the plays are never shuffled for them.  Marts are grouped
aggregates with map-side combining; the roster name lookup is collapsed to one
row per (season, player id) before it is joined, so it cannot fan out.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import clean_text, safe_parse_date, sum_or_zero, surrogate_key, week_start
from quarry.operators.aggregations import any_value_by
from quarry.operators.joins import role_join, unique_lookup_join
from quarry.operators.quality import check_unique_key
from quarry.operators.relational import safe_cast_columns
from quarry.schemas import PLAYS_BIGINT_COLUMNS, PLAYS_DOUBLE_COLUMNS

# Play types the staging model accepts; others are reported by a warning check.
ACCEPTED_PLAY_TYPES = ["pass", "run", "punt", "field_goal", "kickoff", "extra_point",
                       "qb_kneel", "qb_spike", "no_play"]

# Layout of the stored typed table.
PLAYS_PARTITION = "game_date"
PLAYS_CLUSTER = ["posteam", "defteam", "season"]
FACT_CLUSTER = ["season", "possession_team", "defensive_team"]
WEEKLY_PARTITION = "week_start_date"
WEEKLY_CLUSTER = ["season", "team_abbr", "play_type"]


def plays_typed(raw: DataFrame, bigint_columns: Sequence[str] = PLAYS_BIGINT_COLUMNS,
                double_columns: Sequence[str] = PLAYS_DOUBLE_COLUMNS) -> DataFrame:
    """Type the text export: whole numbers and decimals where declared, a date
    for ``game_date``; malformed values become NULL; rows without a valid
    ``game_date`` are dropped.  Other columns stay raw text.

    The column lists default to the 42-column export; a wider export passes
    its own lists.  All casts happen in one projection.
    """
    types = {c: "long" for c in bigint_columns} | {c: "double" for c in double_columns}
    typed = safe_cast_columns(raw, {c: t for c, t in types.items() if c in raw.columns})
    return (typed.withColumn("game_date", safe_parse_date("game_date", "yyyy-MM-dd"))
            .where(F.col("game_date").isNotNull()))


def _blank_id(c: str):
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))


def stg_plays(typed: DataFrame) -> DataFrame:
    """The 39 modelled columns with snake-case names, upper-case team codes
    (not trimmed) and empty player ids as NULL; rows without ids dropped."""
    out = typed.where(F.col("game_id").isNotNull() & F.col("play_id").isNotNull())
    return out.select(
        "game_id", "play_id", "game_date", "season", "week", "season_type",
        F.upper("home_team").alias("home_team"),
        F.upper("away_team").alias("away_team"),
        F.upper("posteam").alias("possession_team"),
        F.upper("defteam").alias("defensive_team"),
        F.col("posteam_type").alias("possession_team_type"),
        F.col("qtr").alias("quarter"),
        "down",
        F.col("ydstogo").alias("yards_to_go"),
        "yardline_100", "goal_to_go", "play_type",
        F.col("desc").alias("play_description"),
        "yards_gained", "epa", "wpa",
        F.col("wp").alias("win_probability"),
        "pass_attempt", "rush_attempt", "complete_pass", "incomplete_pass", "interception",
        "fumble_lost", "touchdown", "pass_touchdown", "rush_touchdown",
        "total_home_score", "total_away_score",
        _blank_id("passer_player_id").alias("passer_gsis_id"), "passer_player_name",
        _blank_id("rusher_player_id").alias("rusher_gsis_id"), "rusher_player_name",
        _blank_id("receiver_player_id").alias("receiver_gsis_id"), "receiver_player_name",
    )


def stg_players(roster: DataFrame) -> DataFrame:
    """Roster with snake-case columns, trimmed text and blank ids as NULL."""
    return roster.select(
        F.col("nflId").cast("long").alias("nfl_id"),
        F.col("season").cast("long").alias("season"),
        F.col("teamId").cast("long").alias("team_id"),
        clean_text("gsisId", blank_to_null=True).alias("gsis_id"),
        clean_text("displayName").alias("player_name"),
        clean_text("firstName").alias("first_name"),
        clean_text("lastName").alias("last_name"),
        clean_text("status").alias("player_status"),
        clean_text("positionGroup").alias("position_group"),
        clean_text("position").alias("position"),
        clean_text("collegeName").alias("college_name"),
        F.col("weight").cast("double").alias("weight"),
        F.col("birthDate").cast("date").alias("birth_date"),
        F.col("jerseyNumber").cast("long").alias("jersey_number"),
    )


def stg_teams(teams: DataFrame) -> DataFrame:
    """Team seasons with trimmed text and an upper-case team code."""
    return teams.select(
        F.col("season").cast("long").alias("season"),
        F.col("teamId").cast("long").alias("team_id"),
        clean_text("abbr", upper=True).alias("team_abbr"),
        clean_text("cityState").alias("city_state"),
        clean_text("fullName").alias("team_name"),
        clean_text("nick").alias("nickname"),
        clean_text("conferenceAbbr").alias("conference"),
        clean_text("divisionAbbr").alias("division"),
    )


def dim_players(players: DataFrame) -> DataFrame:
    """Staged roster rows with a key over (season, nfl_id, team_id)."""
    return players.select(
        surrogate_key(["season", "nfl_id", "team_id"]).alias("player_season_team_key"), "*")


def dim_teams(teams: DataFrame) -> DataFrame:
    """Staged team seasons with a key over (season, team_id)."""
    return teams.select(surrogate_key(["season", "team_id"]).alias("team_season_key"), "*")


_TEAM_ATTRS = {"team_id": "team_id", "team_name": "team_name", "conference": "conference",
               "division": "division"}


def fct_plays(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Plays with a key, offense and defense team attributes of the season,
    a scrimmage flag and turnovers."""
    keyed = plays.select(surrogate_key(["game_id", "play_id"]).alias("play_key"), "*")
    roles = {
        "offense": {c: f"offense_{o}" for c, o in _TEAM_ATTRS.items()},
        "defense": {c: f"defense_{o}" for c, o in _TEAM_ATTRS.items()},
    }
    fact_keys = {"offense": ["season", "possession_team"], "defense": ["season", "defensive_team"]}
    joined = role_join(keyed, teams, roles, fact_keys, ["season", "team_abbr"])
    return joined.withColumns({
        "is_scrimmage_play": (F.coalesce(F.col("pass_attempt"), F.lit(0)) == 1)
        | (F.coalesce(F.col("rush_attempt"), F.lit(0)) == 1),
        "turnovers": F.coalesce(F.col("interception"), F.lit(0))
        + F.coalesce(F.col("fumble_lost"), F.lit(0)),
    })


def _offense_plays(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_scrimmage_play") & F.col("possession_team").isNotNull())


def team_season_performance(fact: DataFrame) -> DataFrame:
    """Offensive season totals per team."""
    out = _offense_plays(fact).groupBy(
        "season",
        F.col("possession_team").alias("team_abbr"),
        F.col("offense_team_name").alias("team_name"),
        F.col("offense_conference").alias("conference"),
        F.col("offense_division").alias("division"),
    ).agg(
        F.count(F.lit(1)).alias("offensive_plays"),
        sum_or_zero("pass_attempt").alias("pass_attempts"),
        sum_or_zero("rush_attempt").alias("rush_attempts"),
        sum_or_zero("yards_gained").alias("total_yards"),
        F.avg("epa").alias("avg_epa_per_play"),
        sum_or_zero("touchdown").alias("touchdowns"),
        F.sum("turnovers").alias("turnovers"),
    )
    return out.select(
        "season", "team_abbr", "team_name", "conference", "division", "offensive_plays",
        "pass_attempts", "rush_attempts",
        (F.col("pass_attempts") / F.col("offensive_plays")).cast("double").alias("pass_rate"),
        "total_yards", "avg_epa_per_play", "touchdowns", "turnovers",
    )


def quarterback_season(fact: DataFrame, players: DataFrame, min_attempts: int = 50) -> DataFrame:
    """Season passing totals per passer and team, named from the roster, for
    groups with at least ``min_attempts`` attempts."""
    passes = fact.where((F.col("pass_attempt") == 1) & F.col("passer_gsis_id").isNotNull())
    named = unique_lookup_join(passes, players, ["season", "passer_gsis_id"], ["season", "gsis_id"],
                               "player_name", "quarterback_name", "passer_player_name")
    out = named.groupBy(
        "season", "passer_gsis_id", "quarterback_name",
        F.col("possession_team").alias("team_abbr"),
        F.col("offense_team_name").alias("team_name"),
    ).agg(
        F.count(F.lit(1)).alias("pass_attempts"),
        sum_or_zero("complete_pass").alias("completions"),
        sum_or_zero("yards_gained").alias("passing_play_yards"),
        sum_or_zero("pass_touchdown").alias("passing_touchdowns"),
        sum_or_zero("interception").alias("interceptions"),
        F.avg("epa").alias("avg_epa_per_attempt"),
        sum_or_zero("epa").cast("double").alias("total_epa"),
    ).where(F.col("pass_attempts") >= min_attempts)
    return out.select(
        "season", "passer_gsis_id", "quarterback_name", "team_abbr", "team_name", "pass_attempts",
        "completions",
        (F.col("completions") / F.col("pass_attempts")).cast("double").alias("completion_rate"),
        "passing_play_yards", "passing_touchdowns", "interceptions", "avg_epa_per_attempt",
        "total_epa",
    )


def rusher_season(fact: DataFrame, players: DataFrame) -> DataFrame:
    """Season rushing totals per ball carrier and team, named from the roster."""
    runs = fact.where((F.col("rush_attempt") == 1) & F.col("rusher_gsis_id").isNotNull())
    named = unique_lookup_join(runs, players, ["season", "rusher_gsis_id"], ["season", "gsis_id"],
                               "player_name", "rusher_name", "rusher_player_name")
    return named.groupBy(
        "season", "rusher_gsis_id", "rusher_name",
        F.col("possession_team").alias("team_abbr"),
        F.col("offense_team_name").alias("team_name"),
    ).agg(
        F.count(F.lit(1)).alias("rush_attempts"),
        sum_or_zero("yards_gained").alias("rushing_yards"),
        sum_or_zero("rush_touchdown").alias("rushing_touchdowns"),
        sum_or_zero("fumble_lost").alias("fumbles_lost"),
        F.avg("epa").alias("avg_epa"),
    )


def weekly_play_trends(fact: DataFrame) -> DataFrame:
    """Weekly offensive totals per team and play type, by the Monday that
    starts the calendar week."""
    return _offense_plays(fact).groupBy(
        week_start("game_date").alias("week_start_date"), "season", "week",
        F.col("possession_team").alias("team_abbr"),
        F.col("offense_team_name").alias("team_name"),
        "play_type",
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        sum_or_zero("yards_gained").alias("yards_gained"),
        F.avg("epa").alias("avg_epa"),
        sum_or_zero("touchdown").alias("touchdowns"),
        F.sum("turnovers").alias("turnovers"),
    )


def team_game_summary(fact: DataFrame) -> DataFrame:
    """Per game and offense: plays, attempts, yards, touchdowns, turnovers, EPA."""
    return _offense_plays(fact).groupBy(
        "game_id", "game_date", "season", "week", F.col("possession_team").alias("team_abbr"),
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        sum_or_zero("pass_attempt").alias("pass_attempts"),
        sum_or_zero("rush_attempt").alias("rush_attempts"),
        sum_or_zero("yards_gained").alias("yards"),
        sum_or_zero("touchdown").alias("touchdowns"),
        F.sum("turnovers").alias("turnovers"),
        F.avg("epa").alias("avg_epa"),
    )


def final_scores(plays: DataFrame) -> DataFrame:
    """``season, team, opponent, own, other``: each side of every regular-season game.

    A game's final score is the largest of its plays; a game without one is left out.
    """
    games = (plays.where((F.col("season_type") == "REG") & F.col("season").isNotNull()
                         & F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
             .groupBy("season", "game_id", "home_team", "away_team")
             .agg(F.max("total_home_score").alias("home"), F.max("total_away_score").alias("away"))
             .where("home IS NOT NULL AND away IS NOT NULL"))
    home, away = (F.struct(F.col(f"{a}_team").alias("team"), F.col(f"{b}_team").alias("opponent"),
                           F.col(a).alias("own"), F.col(b).alias("other")) for a, b in (("home", "away"), ("away", "home")))
    return games.select("season", F.inline(F.array(home, away)))


def season_standings(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season record of each team with its rank in its division.

    ``plays`` are staged plays, ``teams`` the team dimension.  Equal win rates share a rank; a
    team without a division has none.
    """
    sides = final_scores(plays)
    records = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("ties"),
        F.sum("own").alias("points_for"), F.sum("other").alias("points_against"),
    ).withColumn("win_rate", (F.col("wins") + F.col("ties") / 2) / F.col("games"))
    names = (teams.groupBy("season", F.col("team_abbr").alias("team"))
             .agg(F.min(F.struct("team_id", "team_name", "division")).alias("t"))
             .select("season", "team", "t.team_name", "t.division"))
    better = F.rank().over(Window.partitionBy("season", "division").orderBy(F.desc("win_rate")))
    return records.join(names, ["season", "team"], "left").select(
        "season", "team", "team_name", "division", "games", "wins", "losses", "ties", "points_for",
        "points_against", "win_rate", F.when(F.col("division").isNotNull(), better).alias("division_rank"))


def duplicate_plays(fact: DataFrame) -> DataFrame:
    """Every (game_id, play_id) found in more than one row, with its count."""
    return check_unique_key(fact, ["game_id", "play_id"])


def unexpected_play_types(plays: DataFrame) -> DataFrame:
    """Non-NULL play types outside the accepted list, with their row counts."""
    bad = plays.where(F.col("play_type").isNotNull() & ~F.col("play_type").isin(ACCEPTED_PLAY_TYPES))
    return bad.groupBy("play_type").agg(F.count(F.lit(1)).alias("violations"))


def receiver_season(fact: DataFrame, players: DataFrame) -> DataFrame:
    """Season receiving totals per targeted receiver and team, named from the
    roster when possible: targets, receptions, yards, touchdowns, catch rate
    and mean EPA."""
    targets = fact.where((F.col("pass_attempt") == 1) & F.col("receiver_gsis_id").isNotNull())
    named = unique_lookup_join(targets, players, ["season", "receiver_gsis_id"], ["season", "gsis_id"],
                               "player_name", "receiver_name", "receiver_player_name")
    out = named.groupBy(
        "season", "receiver_gsis_id", "receiver_name",
        F.col("possession_team").alias("team_abbr"),
        F.col("offense_team_name").alias("team_name"),
    ).agg(
        F.count(F.lit(1)).alias("targets"),
        sum_or_zero("complete_pass").alias("receptions"),
        sum_or_zero("yards_gained").alias("receiving_yards"),
        sum_or_zero("pass_touchdown").alias("receiving_touchdowns"),
        F.avg("epa").alias("avg_epa"),
    )
    return out.select("season", "receiver_gsis_id", "receiver_name", "team_abbr", "team_name",
                      "targets", "receptions",
                      (F.col("receptions") / F.col("targets")).cast("double").alias("catch_rate"),
                      "receiving_yards", "receiving_touchdowns", "avg_epa")


def team_ratings(plays: DataFrame) -> DataFrame:
    """Points per game of each team, corrected for the opponents it met.

    A rating is the team's mean margin plus the mean rating of its opponents.  These
    equations leave one constant open for each group of teams that games link; the least
    squares solution of smallest norm sets it so that the group's ratings add up to 0.

    Games are summed per pair of teams first, so what is solved for a season has one row per
    pair, however many plays there are.
    """
    pairs = final_scores(plays).groupBy("season", "team", "opponent").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("own") - F.col("other")).alias("margin"))

    def solve(season: pd.DataFrame) -> pd.DataFrame:
        teams, row = np.unique(season["team"], return_inverse=True)
        games, margin = (np.bincount(row, season[c]) for c in ("games", "margin"))
        met = np.zeros((len(teams), len(teams)))
        met[row, np.searchsorted(teams, season["opponent"])] = season["games"]
        rating = np.linalg.lstsq(np.diag(games) - met, margin, rcond=None)[0]
        return pd.DataFrame({"season": season["season"].iloc[0], "team": teams, "games": games.astype("int64"),
                             "avg_margin": margin / games, "schedule_strength": met @ rating / games,
                             "rating": rating})

    return pairs.groupBy("season").applyInPandas(
        solve, "season long, team string, games long, avg_margin double, schedule_strength double, rating double")


def game_drives(plays: DataFrame) -> DataFrame:
    """Plays, yards, touchdowns and turnovers of every drive, the unbroken possession of one team.

    A drive also ends with a half; each overtime period is a half of its own.  A play that
    was delivered more than once counts once.
    """
    once = any_value_by(plays, ["game_id", "play_id"], ["possession_team", "quarter", "yards_gained", "touchdown",
                                                        "interception", "fumble_lost"])
    half = F.when(F.col("quarter") <= 2, 1).when(F.col("quarter") <= 4, 2).otherwise(F.col("quarter"))
    in_game = Window.partitionBy("game_id").orderBy("play_id")
    side = F.struct("possession_team", half.alias("half"))
    drives = (once.where(F.col("possession_team") != "")
              .withColumn("starts", (~side.eqNullSafe(F.lag(side).over(in_game))).cast("int"))
              .withColumn("drive_number", F.sum("starts").over(in_game)))
    return drives.groupBy("game_id", "drive_number").agg(
        F.min("possession_team").alias("team"), F.min("play_id").alias("first_play_id"),
        F.max("play_id").alias("last_play_id"), F.count(F.lit(1)).alias("plays"),
        sum_or_zero("yards_gained").alias("yards"), sum_or_zero("touchdown").alias("touchdowns"),
        (sum_or_zero("interception") + sum_or_zero("fumble_lost")).alias("turnovers"))
