"""Reports on what players do: sessions, levels they stop at, moves between apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainlab.operators import journeys
from retainlab.operators.cohort import cohort_members
from retainlab.operators.events import unified_events
from retainlab.plans.build import load_installs, load_logs


def player_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's play sessions, to count and time visits."""
    return journeys.play_sessions(load_logs(spark, data_dir))


def level_dropoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels at which new players end their first week and don't return."""
    return journeys.level_dropoff(unified_events(load_logs(spark, data_dir)), cohort_members(load_installs(spark, data_dir)))


def moves_between_apps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players lost to one app who play another, so moves aren't read as churn."""
    logs = load_logs(spark, data_dir)
    return journeys.moves_between_apps(unified_events(logs), cohort_members(load_installs(spark, data_dir)), logs)
