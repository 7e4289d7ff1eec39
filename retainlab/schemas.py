"""Declared schemas of the input tables and of the shapes the jobs produce.

Inputs are read with these schemas instead of inferring them, so a log whose
columns drift fails at read time rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Player key: one player of one app on one platform with one puzzle language.
KEY = ["user_id", "app_name", "platform", "puzzle_language"]
# Report rows are keyed by the player key and the cohort's install date.
MEMBER_KEY = KEY + ["install_date"]

# Store platforms whose players form analysis cohorts.
STORE_PLATFORMS = ["googleplay", "ios"]

_KEY_FIELDS = [
    T.StructField("user_id", T.LongType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("puzzle_language", T.StringType()),
]


def _log(*fields: T.StructField) -> T.StructType:
    return T.StructType(
        _KEY_FIELDS
        + [T.StructField("ts", T.TimestampNTZType()), T.StructField("level", T.IntegerType())]
        + list(fields)
        + [T.StructField("recv_ts", T.TimestampNTZType())]
    )


INSTALLS = T.StructType(
    _KEY_FIELDS
    + [
        T.StructField("install_date", T.DateType()),
        T.StructField("bias", T.StringType()),
        T.StructField("first_nation", T.StringType()),
        T.StructField("first_iap_date", T.DateType()),
    ]
)

LOGS: dict[str, T.StructType] = {
    "play_levels": _log(T.StructField("coin_after", T.IntegerType())),
    "challenge_play_levels": _log(
        T.StructField("challenge_level", T.IntegerType()),
        T.StructField("challenge_date", T.StringType()),
    ),
    "coin_gains": _log(
        T.StructField("coin_before", T.IntegerType()),
        T.StructField("coin_award", T.IntegerType()),
    ),
    "coin_costs": _log(
        T.StructField("coin_before", T.IntegerType()),
        T.StructField("cost", T.IntegerType()),
    ),
    "item_use": _log(T.StructField("item_type", T.StringType())),
    "reward_videos": _log(T.StructField("slot", T.StringType())),
    "sys_new_taps": _log(T.StructField("name", T.StringType())),
}

LOG_NAMES = list(LOGS)

TABLES: dict[str, T.StructType] = {"player_install_date": INSTALLS, **LOGS}

# The common shape every event log is normalised into.
NORMALISED_EVENT = T.StructType(
    _KEY_FIELDS
    + [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("challenge_date", T.StringType()),
        T.StructField("coin_after", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("install_date", T.DateType()),
        T.StructField("first_nation", T.StringType()),
        T.StructField("first_iap_date", T.DateType()),
        T.StructField("type", T.StringType()),
    ]
)

# One stored report row per cohort member.
REPORT = T.StructType(
    _KEY_FIELDS
    + [
        T.StructField("install_date", T.DateType()),
        T.StructField("first_nation", T.StringType()),
        T.StructField("level_max", T.IntegerType()),
        T.StructField("load_days", T.LongType()),
        T.StructField("challenge_gids", T.LongType()),
        T.StructField("challenge_games", T.LongType()),
        T.StructField("coin_after", T.IntegerType()),
        T.StructField("enjoy_status", T.StringType()),
        T.StructField("first_iap_date", T.DateType()),
        T.StructField("retention_ts", T.TimestampNTZType()),
        T.StructField("retention_predict", T.IntegerType()),
    ]
)
REPORT_COLUMNS = REPORT.fieldNames()

# The seven model features, in the order the model sees them.
FEATURES = [
    "level_max",
    "load_days",
    "challenge_gids",
    "challenge_games",
    "coin_after",
    "enjoy_status_m",
    "iap_status_m",
]
LABEL = "retention_status_m"

# Partition columns of the stored report table.
REPORT_PARTITIONS = ["install_date", "app_name", "puzzle_language"]
