"""The per-item Markov chain: transitions, counts and transition matrices.

Two arithmetics are offered (see ``ModelConfig.mode``).  The *compatible*
tables count by label text and attach the priors to the list labels; the
*corrected* matrix counts on state indices and is a proper add-one smoothed
estimate whose rows sum to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockchain.functions.labels import labels_agree, list_label, observation_label
from stockchain.functions.once import evaluate_once
from stockchain.functions.percent import rounded_ratio_milli


def state_transitions(classified: DataFrame) -> DataFrame:
    """Each series row paired with the item's next observed row:
    ``item_cd, month, from_index, from_status, to_index, to_status``.

    Older months are not gap-filled, so a pair can span missing months.
    Each item yields one row fewer than its series.
    """
    return (classified.where(F.col("next_month").isNotNull())
            .select("item_cd", "month",
                    F.col("state_index").alias("from_index"), F.col("status").alias("from_status"),
                    F.col("next_index").alias("to_index"), F.col("next_status").alias("to_status")))


def origin_states(classified: DataFrame) -> DataFrame:
    """Every series row except each item's latest month:
    ``item_cd, month, state_index, status``."""
    return (classified.where(F.col("next_month").isNotNull())
            .select("item_cd", "month", "state_index", "status"))


def state_counts(origins: DataFrame, space: DataFrame, grid: DataFrame) -> DataFrame:
    """Smoothed departures from each state label, counted by label text:
    ``item_cd, status, count``.

    ``count`` is the number of origin rows with that label, plus ``n`` when
    the label is one of the item's list labels.  Labels come from both
    schemes; one text present in both forms one row.
    """
    observed = origins.select("item_cd", "status", F.lit(1).alias("seen"), F.lit(0).cast("long").alias("prior"))
    priors = (space.join(grid.select("item_cd", "top_state").hint("shuffle_hash"), "item_cd")
              .select("item_cd", F.col("list_label").alias("status"), F.lit(0).alias("seen"),
                      F.col("top_state").alias("prior")))
    return (observed.unionByName(priors).groupBy("item_cd", "status")
            .agg((F.sum("seen") + F.sum("prior")).cast("long").alias("count")))


def transition_counts(transitions: DataFrame, grid: DataFrame) -> DataFrame:
    """Add-one smoothed count of each pair of state labels:
    ``item_cd, status_head, status_tail, count``.

    All pairs of list labels get one; observed pairs add their count under
    their observation labels.  The pair grid is quadratic in the number of
    states.

    An item has at most one transition per series month, so its observed
    pairs fit in a small map beside its number of states.  The cells are
    exploded from that row and look up their count: the quadratic grid is
    never aggregated, sorted or shuffled.  An observed pair whose labels are
    not both list labels is no cell; it follows the cells of its first state.
    """
    by_head = (transitions.groupBy("item_cd", "from_index", "to_index").agg(F.count("*").alias("n"))
               .groupBy("item_cd", "from_index")
               .agg(F.map_from_entries(F.collect_list(F.struct("to_index", "n"))).alias("seen"))
               .select("item_cd", F.struct("from_index", "seen").alias("head")))
    per_item = (grid.select("item_cd", "top_state").unionByName(by_head, allowMissingColumns=True)
                .groupBy("item_cd").agg(F.max("top_state").alias("top_state"),
                                        F.map_from_entries(F.collect_list("head")).alias("heads")))
    all_states = F.sequence(F.lit(0).cast("long"), F.col("top_state"))
    heads = (per_item.select("item_cd", "top_state", "heads", F.explode(all_states).alias("from_index"))
             .select("item_cd", "top_state", "from_index", F.col("heads")[F.col("from_index")].alias("seen")))
    apart = F.filter(F.map_keys("seen"), lambda to_index: ~(labels_agree(F.col("from_index")) & labels_agree(to_index)))
    tails = F.concat(all_states, F.coalesce(apart, F.array().cast("array<bigint>")))
    pairs = heads.select("item_cd", "top_state", "from_index", "seen", F.posexplode(tails).alias("place", "to_index"))
    head, tail = F.col("from_index"), F.col("to_index")
    cell = F.col("place") <= F.col("top_state")
    seen = F.when(~cell | (labels_agree(head) & labels_agree(tail)), F.col("seen")[tail])
    return pairs.select("item_cd",
                        F.when(cell, list_label(head)).otherwise(observation_label(head)).alias("status_head"),
                        F.when(cell, list_label(tail)).otherwise(observation_label(tail)).alias("status_tail"),
                        (F.coalesce(seen, F.lit(0)) + cell.cast("long")).alias("count"))


def transition_matrix(pair_counts: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Compatible transition probabilities: ``item_cd, xAxis, yAxis, probability``.

    Each pair count is divided by the row count of its first label and rounded
    half up to three places; pairs whose first label has no row count are
    left out.  Rows may sum above one.

    An item's row counts (one per label) are gathered into a small map and
    joined to the cells on the item alone, so the quadratic cell table keeps
    its partitioning by item and is not shuffled again.  The maps are always
    the side held in memory, a part of the items at a time: stored cells
    repeat their labels and take so few bytes that they would pass for a
    table small enough to broadcast.
    """
    totals = (row_counts.groupBy("item_cd")
              .agg(F.map_from_entries(F.collect_list(F.struct("status", "count"))).alias("totals")))
    joined = pair_counts.join(totals.hint("shuffle_hash"), "item_cd")
    return (evaluate_once(joined, F.col("totals")[F.col("status_head")], "total")
            .where(F.col("total").isNotNull())
            .select("item_cd", F.col("status_head").alias("xAxis"), F.col("status_tail").alias("yAxis"),
                    (rounded_ratio_milli(F.col("count"), F.col("total")) / 1000.0).alias("probability")))


def transition_matrix_corrected(transitions: DataFrame, grid: DataFrame) -> DataFrame:
    """Add-one smoothed transition probabilities between state indices:
    ``item_cd, from_index, to_index, from_status, to_status, probability``.

    ``probability = (N(i, j) + 1) / (N(i) + n + 1)``, unrounded, so every row
    sums to one.

    An item has at most one transition per series month, so its pair and
    row counts fit in two small maps on the item's grid row.  The cells are
    exploded from that row and looked up in the maps: the quadratic cell
    grid is never joined or shuffled.
    """
    pair_maps = (transitions.groupBy("item_cd", "from_index", "to_index").agg(F.count("*").alias("n"))
                 .groupBy("item_cd")
                 .agg(F.map_from_entries(F.collect_list(F.struct(F.struct("from_index", "to_index"), "n")))
                      .alias("pair_n")))
    row_maps = (transitions.groupBy("item_cd", "from_index").agg(F.count("*").alias("n"))
                .groupBy("item_cd")
                .agg(F.map_from_entries(F.collect_list(F.struct("from_index", "n"))).alias("row_n")))
    per_item = grid.join(pair_maps, "item_cd", "left").join(row_maps, "item_cd", "left")
    from_states = F.sequence(F.lit(0).cast("long"), F.col("top_state"))
    cells = (per_item.select("item_cd", "top_state", "pair_n", "row_n", F.explode(from_states).alias("from_index"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("top_state"))).alias("to_index")))
    pair_count = F.coalesce(F.col("pair_n")[F.struct(F.col("from_index"), F.col("to_index"))], F.lit(0))
    row_count = F.coalesce(F.col("row_n")[F.col("from_index")], F.lit(0))
    return cells.select("item_cd", "from_index", "to_index",
                        observation_label(F.col("from_index")).alias("from_status"),
                        observation_label(F.col("to_index")).alias("to_status"),
                        ((pair_count + 1) / (row_count + F.col("top_state") + 1)).alias("probability"))
