"""Load the records of many runs at once, accepting or rejecting each run's batch as a whole."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.operators.joins import with_join_hint
from caskbook.operators.normalize import valid_records
from caskbook.plans.upsert import stage_batch, upsert
from caskbook.plans.warehouse import Warehouse
from caskbook.schema import LOADED_AT
from caskbook.sources.scratch import Scratch

log = logging.getLogger(__name__)

GATE_RESULTS = "gate_results"
ALERTS = "load_alerts"


def load_passing_runs(
    warehouse: Warehouse, raw_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Upsert the runs whose verdict is ``loaded``, ordered by run and record; see :mod:`caskbook.quality.gates`.

    Each rejected run adds a row to the ``load_alerts`` table. Returns the verdicts with the number of keys that each
    run ``inserted``, as stored in the ``gate_results`` table.
    """
    is_rejected = F.col("verdict") != "loaded"
    with Scratch(warehouse.spark) as scratch, warehouse.begin() as transaction:
        verdicts = scratch.save(verdicts_df, refused=F.count_if(is_rejected))
        rejected_df = verdicts.rows.filter(is_rejected)
        rejected_count = verdicts.metrics["refused"]
        accepted_df = raw_df.join(
            with_join_hint(rejected_df.select("run_id"), rejected_count),
            "run_id",
            "left_anti",
        )
        valid_df = valid_records(
            accepted_df, "run_id", "record_id", f"landed_at AS {LOADED_AT}"
        )
        result = upsert(
            transaction,
            stage_batch(valid_df, scratch, "struct(run_id, record_id)"),
            scratch,
        )

        new_keys_df = (
            result.changes().filter("stored IS NULL").select("first_arrival.run_id")
        )
        insert_counts_df = new_keys_df.groupBy("run_id").agg(
            F.count("*").alias("inserted")
        )
        transaction.replace(
            GATE_RESULTS,
            verdicts.rows.join(insert_counts_df, "run_id", "left").fillna(
                0, "inserted"
            ),
        )
        transaction.append(ALERTS, rejected_df)

    if rejected_count:
        log.warning(
            "%d of %d runs were refused; see table %s",
            rejected_count,
            verdicts.size,
            ALERTS,
        )
    return transaction.read(GATE_RESULTS)
