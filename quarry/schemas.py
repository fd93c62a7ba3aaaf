"""Declared schemas of the raw inputs, seeds and messages.

Every field is nullable, as in the source files.  Column order is file order,
which matters for CSV: a declared CSV schema binds by position.
"""

from __future__ import annotations

from pyspark.sql import types as T


# Simple type names used in the declarations below.
_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "string": T.StringType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(ddl: str) -> T.StructType:
    """``"name type, name type"`` to a StructType of nullable fields."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# Green (street-hail and dispatch) trips, 20 columns.
GREEN_TRIPS = _struct(
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type int, trip_type int, "
    "congestion_surcharge double"
)

# Yellow (metered street-hail) trips, 18 columns.
YELLOW_TRIPS = _struct(
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

# High-volume for-hire trips, 7 columns.
FHV_TRIPS = _struct(
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, SR_Flag string"
)

TRIP_SCHEMAS = {"green": GREEN_TRIPS, "yellow": YELLOW_TRIPS, "fhv": FHV_TRIPS}

TAXI_ZONES = _struct("locationid int, borough string, zone string, service_zone string")

# Payment code lookup of the incremental pipeline.
PAYMENT_LOOKUP = _struct("payment_type_id int, payment_type_name string")

# Rows of the ingestion table: the eight declared columns; other columns of
# the monthly files ride along.
INGESTED_TRIPS = _struct(
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, "
    "dropoff_location_id int, fare_amount double, payment_type int, taxi_type string, "
    "extracted_at timestamp"
)

# A ride message as JSON: zones, distance, amount and pickup in epoch milliseconds.
RIDE_EVENT = _struct(
    "PULocationID bigint, DOLocationID bigint, trip_distance double, total_amount double, "
    "tpep_pickup_datetime bigint"
)

# The raw play-by-play export, every field text, in file order.
PLAYS_RAW_COLUMNS = [
    "play_id", "game_id", "home_team", "away_team", "season_type", "week", "posteam",
    "posteam_type", "defteam", "side_of_field", "yardline_100", "game_date",
    "game_seconds_remaining", "qtr", "down", "goal_to_go", "ydstogo", "desc", "play_type",
    "yards_gained", "pass_attempt", "rush_attempt", "complete_pass", "incomplete_pass",
    "interception", "fumble_lost", "touchdown", "pass_touchdown", "rush_touchdown",
    "total_home_score", "total_away_score", "epa", "wpa", "wp", "passer_player_id",
    "passer_player_name", "rusher_player_id", "rusher_player_name", "receiver_player_id",
    "receiver_player_name", "season", "qb_epa",
]
PLAYS_RAW = T.StructType([T.StructField(c, T.StringType()) for c in PLAYS_RAW_COLUMNS])

# Typing of the play export: whole-number columns and decimal columns; every
# other column but game_date stays text.
PLAYS_BIGINT_COLUMNS = [
    "play_id", "game_id", "week", "yardline_100", "game_seconds_remaining", "qtr", "down",
    "goal_to_go", "ydstogo", "yards_gained", "pass_attempt", "rush_attempt", "complete_pass",
    "incomplete_pass", "interception", "fumble_lost", "touchdown", "pass_touchdown",
    "rush_touchdown", "total_home_score", "total_away_score", "season",
]
PLAYS_DOUBLE_COLUMNS = ["epa", "wpa", "wp", "qb_epa"]

ROSTER = _struct(
    "nflId bigint, season bigint, teamId bigint, gsisId string, displayName string, "
    "firstName string, lastName string, status string, positionGroup string, position string, "
    "collegeName string, weight double, birthDate date, jerseyNumber bigint"
)

TEAM_SEASONS = _struct(
    "season bigint, teamId bigint, abbr string, cityState string, fullName string, nick string, "
    "conferenceAbbr string, divisionAbbr string"
)

# Shop seeds and raw tables; money is integer cents.
SHOP_CUSTOMERS = _struct("ID string, NAME string")
SHOP_ORDERS = _struct(
    "id string, store_id string, customer string, subtotal bigint, tax_paid bigint, "
    "order_total bigint, ordered_at timestamp_ntz"
)
SHOP_ORDER_ITEMS = _struct("id string, order_id string, sku string")
SHOP_PRODUCTS = _struct("sku string, name string, type string, price bigint, description string")
SHOP_SUPPLIES = _struct("id string, name string, cost bigint, perishable boolean, sku string")
SHOP_STORES = _struct("id string, name string, opened_at timestamp_ntz, tax_rate double")

# Networking contacts seed; every field is text.
CONTACTS = _struct("name string, networking_through string, position string, contact_date string")
