"""Cleaning report rows into model input.

Defaults fill the NULLs that mean "nothing observed"; three encoders turn the
rating answer, the purchase date and the return time into integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.schemas import FEATURES, LABEL, MEMBER_KEY, REPORT_COLUMNS

# Values used for missing report fields: no nation known, no level played,
# and the starting coin balance of a new player.
FILL_DEFAULTS = {"first_nation": "unknown", "level_max": 0, "coin_after": 200}
# The rating-prompt answer that counts as a positive rating.
ENJOY_YES = "enjoy-yes"

PREPARED_COLUMNS = REPORT_COLUMNS + ["enjoy_status_m", "iap_status_m", "retention_status_m"]


def prepare_features(reports: DataFrame) -> DataFrame:
    """Fill defaults, encode the three flags, drop rows with a missing feature."""
    out = (
        reports.select(*REPORT_COLUMNS)
        .na.fill(FILL_DEFAULTS)
        .withColumn(
            "enjoy_status_m",
            F.when(F.col("enjoy_status").isNull(), F.lit(-1))
            .when(F.col("enjoy_status") == ENJOY_YES, F.lit(1))
            .otherwise(F.lit(0)),
        )
        .withColumn("iap_status_m", F.col("first_iap_date").isNotNull().cast("int"))
        .withColumn(LABEL, F.col("retention_ts").isNotNull().cast("int"))
    )
    return out.na.drop(subset=FEATURES).select(*PREPARED_COLUMNS)


def report_features():
    """The seven model features computed straight from report columns, with the
    same defaults and encoders as :func:`prepare_features`, as an array of
    doubles. Lets stored rows be predicted without rewriting their columns."""
    enjoy = (
        F.when(F.col("enjoy_status").isNull(), F.lit(-1))
        .when(F.col("enjoy_status") == ENJOY_YES, F.lit(1))
        .otherwise(F.lit(0))
    )
    cols = [
        F.coalesce(F.col("level_max"), F.lit(FILL_DEFAULTS["level_max"])),
        F.col("load_days"),
        F.col("challenge_gids"),
        F.col("challenge_games"),
        F.coalesce(F.col("coin_after"), F.lit(FILL_DEFAULTS["coin_after"])),
        enjoy,
        F.col("first_iap_date").isNotNull().cast("int"),
    ]
    return F.array(*[c.cast("double") for c in cols])


def report_label():
    """1 when the member returned in week two, else 0."""
    return F.col("retention_ts").isNotNull().cast("int")


def assemble_features(prepared: DataFrame) -> DataFrame:
    """The seven features as an array of doubles, in model order, plus the label."""
    return prepared.select(
        *MEMBER_KEY,
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col(LABEL).alias("label"),
    )
