"""Incremental loads that merge new input files into a target table, each row exactly once.

The stream's checkpoint tracks which files have been processed. Row timestamps are not used to
track progress, so rows may arrive out of order. Each run reads only files added since the last.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from hayari.sinks.tables import CombineFn, PartitionedTable
from hayari.streaming.runner import CATCH_UP, run_batches
from hayari.workspace import Folder, materialize_with_metrics


def merge_new_rows(
    stream: DataFrame,
    folder: Folder,
    table: PartitionedTable,
    compute_changes: Callable[[DataFrame], DataFrame],
    combine: CombineFn,
) -> None:
    """Compute changes from rows added since the last run in `folder` and merge them into `table`.

    Changes with a `load_day` column are merged as one load per day, oldest first.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        changes = compute_changes(batch)
        if "load_day" not in changes.columns:
            table.merge(changes, (batch_id,), combine)
            return
        materialized, metrics = materialize_with_metrics(
            changes, ["load_day"], days=collect_set("load_day")
        )
        for day_index, day in enumerate(sorted(metrics["days"])):
            table.merge(
                materialized.filter(col("load_day") == day),
                (batch_id, day_index),
                combine,
            )

    run_batches(stream, merge_batch, folder, CATCH_UP)
