"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents, shuffled anew for every epoch. A document's virtual finish
time is the number of words that its source has sent up to its end, divided by the source's weight.
Serving all queues by finish time keeps every beginning of the mix close to the weights, and when a
source runs out of epochs the others share its part. The mix ends at the budget.

Only sizes and keys are sorted. No step gathers a source, or the list of sources, in one place.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
)

from kerbside.frames import create_local_df
from kerbside.llm.skew import build_row_key, salted_join, with_running_totals
from kerbside.storage.scratch import materialize

# Adds a ``weight`` to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0
) -> Weighting:
    """Weights by the sources' names."""

    def weigh(sources: DataFrame) -> DataFrame:
        given = create_local_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        named = sources.join(given, sources["source"].eqNullSafe(given["name"]), "left")
        return named.drop("name").fillna(default, "weight")

    return weigh


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """A pattern of weights, dealt in turn to the sources in code point order, with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        ranked = with_running_totals(flagged, ["unnamed", "source"], rank=lit(1))
        turn = (ranked["rank"] % len(pattern)).cast("int")
        weight = get(lit([float(weight) for weight in pattern]), turn)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``schedule`` has a row
    for each time that a document is served, with its ``epoch`` and the words before it,
    ``position``.
    """

    sources: DataFrame
    schedule: DataFrame
    _sizes: DataFrame
    _docs: DataFrame
    _identity: Column

    def shares(self) -> DataFrame:
        """For each input row its size, its source's size and target, and the words ``taken``."""
        served = self.schedule.groupBy("row").agg(count("*").alias("copies"))
        return (
            self._sizes.join(served, "row", "left")
            .fillna(0, "copies")
            .withColumn("taken", col("size") * col("copies"))
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "copies",
                "queue.source",
            )
        )

    def documents(self, position_column: str | None = None) -> DataFrame:
        """The input's rows, each as often as it is served, optionally with its place in the mix."""
        originals = self._docs.select(
            self._identity.alias("identity"), struct("*").alias("doc")
        )
        served = originals.dropDuplicates(["identity"]).join(self.schedule, "identity")
        doc = col("doc")
        if position_column:
            doc = doc.withField(position_column, col("position"))
        return served.select(doc.alias("doc")).select("doc.*")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` words, by default as many as the corpus has.

    A source's target is its share of the budget by weight, but at most ``max_epochs`` times its
    size; the excess goes to the others. Documents are served whole, so a source misses its target
    by less than one of them. The same rows and seed always give the same mix.

    Null is a source like any other. Null and empty texts have no words and are never served, nor is
    a source without a positive weight. Repeated rows are documents of their own. Equal finish times
    are served in the order of the sources. No rows give an empty mix. Other columns pass through
    ``documents`` unchanged, and only break ties between rows that are otherwise equal.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    key = build_row_key(id_column, text_column, source_column)
    # As text, a row can be hashed whatever its types; a map itself cannot.
    identity = build_row_key(id_column, key, struct("*").cast("string"))
    size = regexp_count(coalesce(col(text_column), lit("")), lit(_WORD_PATTERN))
    measured = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            identity.alias("identity"),
            key.alias("key"),
            col(id_column).alias("doc_id"),
            struct(col(source_column).cast("string").alias("source")).alias("queue"),
            size.cast("long").alias("size"),
        )
    )
    totals = measured.groupBy("queue.source").agg(F.sum("size").alias("source_size"))
    weighted = materialize(
        weighting(totals).withColumn("weight", greatest("weight", lit(0.0)))
    )
    if budget is None:
        budget = weighted.agg(F.sum("source_size")).first()[0] or 0
    sources = _with_targets(weighted, budget, max_epochs)
    by_queue = sources.withColumn("queue", struct("source")).drop("source")
    sizes = materialize(salted_join(measured, by_queue, "queue", "row"))
    return MixPlan(
        sources, _build_schedule(sizes, budget, max_epochs, seed), sizes, docs, identity
    )


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Share the budget by weight, up to each source's supply.

    Sources run dry in the order of their supply per weight. Supposing that those before a source
    are dry gives a level of words per weight for the rest; the true level is the highest of these.
    """
    supply = col("source_size") * max_epochs
    active = sources.filter("weight > 0").withColumn(
        "depth", try_divide(supply, "weight")
    )
    all_weight = active.agg(F.sum("weight")).first()[0] or 0.0
    drying = with_running_totals(
        active, ["depth", "source"], dry_supply=supply, dry_weight=col("weight")
    )
    open_weight = greatest(all_weight - col("dry_weight"), "weight")
    level = (
        drying.agg(F.max((budget - col("dry_supply")) / open_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(supply.cast("double"), level * col("weight"))
    )


def _build_schedule(
    sizes: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    arrivals = (
        sizes.filter("size > 0 AND weight > 0")
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
        .select("row", "identity", "queue", "size", "weight", "target", "epoch", "draw")
    )
    order = ["epoch", "draw", "identity", "row"]
    queued = with_running_totals(arrivals, order, ["queue"], sent=col("size"))
    # A document is eligible only if it starts before its source's target. Otherwise a source of
    # short documents would take the room of others' long ones that finish just too late.
    eligible = queued.filter("sent < target")
    timed = eligible.withColumn("finish_time", expr("(sent + size) / weight"))
    served = with_running_totals(timed, ["finish_time", "queue"], position=col("size"))
    # The document that crosses the budget is served if at least half of it fits.
    return served.filter(expr("position + size / 2") <= budget).select(
        "row", "identity", "queue.source", "epoch", "size", "finish_time", "position"
    )
