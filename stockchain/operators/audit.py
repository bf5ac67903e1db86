"""Where the movement history and the source database disagree.

The history only takes in inserted movements.  Updates, deletes and bootstrap
loads pass it by, so it drifts away from the database; the audit names every
movement on which the two differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockchain.functions.timeparse import month_text
from stockchain.operators.history import valid_movements
from stockchain.sources.tables import RANK, keep_highest_rank

MISSING, SURPLUS, CHANGED = "missing", "surplus", "changed"
_VALUES = ["item_cd", "month", "quantity"]


def source_movements(movements: DataFrame, changes: DataFrame) -> DataFrame:
    """The movements that the source database holds now: ``id, item_cd, month, quantity``.

    These are the valid landed movements after all ``changes`` (see
    ``cdc.movement_changes``); per id the change with the greatest position
    decides, and any change outranks the landed row.
    """
    position = ["kafka_ts", "kafka_partition", "kafka_offset"]
    landed = valid_movements(movements).select("id", *_VALUES, F.lit(False).alias("deleted"), F.lit(False).alias("changed"))
    rows = landed.unionByName(changes.withColumn("changed", F.lit(True)), allowMissingColumns=True)
    ranked = rows.select("id", *_VALUES, "deleted", F.struct("changed", *position).alias(RANK))
    return keep_highest_rank(ranked, ["id"]).where("not deleted").drop("deleted")


def history_audit(history: DataFrame, source: DataFrame) -> DataFrame:
    """One row per movement id on which ``history`` and ``source`` disagree, with the values of each side.

    Both hold ``id, item_cd, month, quantity`` once per id.  ``finding`` is
    ``missing`` (only in the source), ``surplus`` (only in the history) or
    ``changed`` (code, month or quantity differ).
    """
    sides = [side.select("id", F.struct(*_VALUES).alias(name)) for side, name in ((history, "history"), (source, "source"))]
    finding = (F.when(F.col("history").isNull(), F.lit(MISSING)).when(F.col("source").isNull(), F.lit(SURPLUS))
               .when(~F.col("history").eqNullSafe(F.col("source")), F.lit(CHANGED)))
    return (sides[0].join(sides[1], "id", "full").withColumn("finding", finding).where(F.col("finding").isNotNull())
            .select("id", "finding",
                    *[F.col(f"{side}.item_cd").alias(f"{side}_item_cd") for side in ("history", "source")],
                    *[month_text(F.col(f"{side}.month")).alias(f"{side}_month") for side in ("history", "source")],
                    *[F.col(f"{side}.quantity").alias(f"{side}_quantity") for side in ("history", "source")]))
