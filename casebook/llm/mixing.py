"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents in a seeded random order, repeated once per epoch. A document's
virtual finish time is its source's cumulative word count (including the document) divided by the
source's target. Sorting by finish time interleaves the sources proportionally throughout the mix,
not just in aggregate. The sorted result is then truncated at the word budget.

Running totals are computed over sorted ranges, so a skewed source is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.draws import deterministic_uniform
from casebook.functions.text import column
from casebook.llm.rows import ROW_KEY, fetch_rows, row_key
from casebook.operators.joins import Lookup, join_lookups
from casebook.operators.ordering import with_row_numbers, with_running_totals
from casebook.schema import SEED
from casebook.sources.scratch import pin


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    The word budget is ``budget_share`` times the corpus word count, and each document is sampled at
    most ``max_epochs`` times.

    ``weights`` maps source names to weights; unlisted sources get 0. If it is a sequence, weights
    are assigned cyclically to the sources in code-point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "A mix needs weights and a budget of 0 or more, and at least 1 epoch"
            )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    n_words = F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("bigint")


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        cases = (
            F.when(F.col("queue.source").eqNullSafe(s), w)
            for s, w in config.weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weights = F.lit([float(weight) for weight in config.weights])
    ranked = with_row_numbers(sources, ["queue"], "rank")
    return ranked.withColumn(
        "weight", weights[F.col("rank") % len(config.weights)]
    ).drop("rank")


def _targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Split the budget by weight, redistributing any excess over a source's available words."""
    available = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = available <= weight * words_per_weight
        allocated, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, available).otherwise(0.0)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if (
            not active_weight
            or (budget - allocated) / active_weight <= words_per_weight
        ):
            target = F.least(available, weight * words_per_weight)
            return sources.select("queue", "source_size", target.alias("target"))
        words_per_weight = (budget - allocated) / active_weight


def _allocate_budget(items: DataFrame, budget: float, config: MixConfig) -> DataFrame:
    """Return each selected item with the start ``positions`` of its copies in the mix."""
    size = F.col("size")
    random_order = [
        deterministic_uniform(F.col(f"{ROW_KEY}.id"), config.seed, "mix"),
        ROW_KEY,
        "item",
    ]
    queued = with_running_totals(
        items.filter(size > 0), random_order, ["size"], by=["queue"]
    )
    cumulative_size = F.col("epoch") * F.col("source_size") + F.col("running_size")
    candidates = (
        queued.withColumn("epoch", F.explode(F.lit(list(range(config.max_epochs)))))
        .filter(cumulative_size - size < F.col("target"))
        .select(
            "item",
            "queue",
            "size",
            (cumulative_size / F.col("target")).alias("finish_time"),
        )
    )
    scheduled = with_running_totals(candidates, ["finish_time", "queue"], ["size"])
    positions = F.sort_array(F.collect_list(F.col("running_size") - size)).alias(
        "positions"
    )
    return (
        scheduled.filter(F.col("running_size") <= budget).groupBy("item").agg(positions)
    )


def _build_mix_plan(
    docs: DataFrame, config: MixConfig, id_column: str, text: str, source: str
) -> DataFrame:
    source_name = column(source).cast("string")
    queue_key = F.struct(
        source_name.isNull().alias("unnamed"), source_name.alias("source")
    ).alias("queue")
    item_id = F.monotonically_increasing_id().alias("item")
    size = word_count(column(text)).alias("size")
    items = pin(docs.select(item_id, row_key(docs, id_column), queue_key, size))
    source_sizes = items.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = pin(_with_weights(source_sizes, config))
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    items = join_lookups(
        items, Lookup(_targets(sources, budget, config.max_epochs), ["queue"])
    )
    plan = items.join(_allocate_budget(items, budget, config), "item", "left")
    return plan.withColumn("positions", F.coalesce("positions", F.array()))


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The output has the id, ``size``, ``source_size``, the source's ``target``, ``taken``, ``copies``
    and ``source``. Sizes are in words, and ``taken`` is the total across all copies.

    Documents are never split, and each source is within one document of its target. A null source
    is treated as its own source. Text that is null or has no words has size 0 and is never
    selected. Duplicate rows are queued separately, and ties in finish time are broken by source.
    """
    copies = F.size("positions").cast("bigint")
    return _build_mix_plan(docs, config, id_column, text, source).select(
        F.col(f"{ROW_KEY}.id").alias(id_column),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "queue.source",
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    position: str | None = "mix_position",
) -> DataFrame:
    """Return the documents selected by :func:`plan_mix`, with one row per copy.

    If ``position`` is set, it names an output column holding each copy's word offset in the mix.
    Sort by that column to read the sources evenly interleaved.
    """
    plan = _build_mix_plan(docs, config, id_column, text, source)
    copies = plan.select(ROW_KEY, F.explode("positions"))
    selected_keys = (
        copies.toDF(ROW_KEY, position) if position else copies.select(ROW_KEY)
    )
    return fetch_rows(docs, id_column, selected_keys)
