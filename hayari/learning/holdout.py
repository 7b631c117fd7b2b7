"""Time-based holdout split, so that a model is evaluated on posts newer than its training data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hayari.functions.clock import MINUTES_PER_HOUR, to_epoch_hour, tick_to_timestamp

HELD_OUT_HOURS = 24


@dataclass(frozen=True)
class Holdout:
    """Training and held-out posts, with the range of epoch hours that each covers."""

    training: DataFrame
    held_out: DataFrame
    training_hours: range
    held_out_hours: range


def split_holdout(posts: DataFrame, hours: int = HELD_OUT_HOURS) -> Holdout:
    """Hold out the last `hours` clock hours by `received_at`, ending at the latest post's hour."""
    hour_bounds = posts.agg(
        to_epoch_hour(F.min("received_at")), to_epoch_hour(F.max("received_at"))
    )
    first_hour, last_hour = (hour or 0 for hour in hour_bounds.first())
    cutoff_hour = last_hour + 1 - hours
    is_training = col("received_at") < tick_to_timestamp(
        lit(cutoff_hour * MINUTES_PER_HOUR).cast("bigint")
    )
    return Holdout(
        training=posts.filter(is_training),
        held_out=posts.filter(~is_training),
        training_hours=range(first_hour, cutoff_hour),
        held_out_hours=range(cutoff_hour, last_hour + 1),
    )
