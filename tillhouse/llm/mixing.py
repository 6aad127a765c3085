"""Mix sources to target weights by upsampling and downsampling documents.

Only per-source totals are aggregated. Each document is then sampled by its own hash, so runs are exactly reproducible
and a source that dominates the corpus is never shuffled to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import left_join_results, document_key
from tillhouse.operators.ranking import with_running_total
from tillhouse.sources.scratch import materialize

PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as zero."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = with_running_total(
        docs.groupBy("source").count(), [F.asc_nulls_last("source")], "count"
    )
    pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source",
        F.lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Resample documents according to ``plan_mix`` with the given ``settings``, adding a zero-based ``copy`` index.

    An existing ``copy`` column is replaced and columns named in ``PLAN_COLUMNS`` are dropped. All others are preserved.
    """
    sampled_docs = plan_mix(docs, weights, **settings).filter(F.col("copies") > 0)
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    ).drop(*PLAN_COLUMNS)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add per-document ``size`` and ``copies`` columns and per-source ``source_size``, ``target`` and ``rate`` columns.

    ``weights`` provides a ``weight`` for each ``source``. A total of ``budget`` times the corpus size is allocated by
    weight. Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight.
    Each document gets ``floor(rate)`` copies, plus one more with probability equal to the fractional part of ``rate``.
    ``size`` is the token count and defaults to the word count of ``text``.

    Null is treated as a regular source. Sources with no positive weight or no tokens are not sampled, and multiple
    weights for one source are summed. Null text has size zero. All rows are returned, and duplicate rows get the same
    number of copies. Other columns are preserved unless their names collide with the new ones.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.coalesce(size, F.lit(0)).cast("long")
    )
    sized_docs = docs.withColumn("size", size)
    source_sizes = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        left_join_results(source_sizes, source_weights, source=F.col("source"))
    )

    allocation = F.when(
        F.col("weight") > 0,
        F.col("weight") * _tokens_per_weight(sources, budget, max_repeats),
    ).otherwise(0)
    target = F.least(allocation, F.col("source_size") * float(max_repeats))
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)), F.lit(max_repeats)
    )
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *document_key().values()), 11)
        / 2**53
    )
    copies = F.floor("rate") + (uniform_sample < F.col("rate") - F.floor("rate")).cast(
        "long"
    )
    return left_join_results(sized_docs, rates, source=F.col("source")).withColumn(
        "copies", copies
    )


def _tokens_per_weight(sources: DataFrame, budget: float, max_repeats: float) -> float:
    """Compute the tokens allocated per unit of weight after redistributing the excess from capped sources."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight >= cap
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if((weight > 0) & is_capped),
            F.sum(F.when((weight > 0) & is_capped, cap).otherwise(0)),
            F.sum(F.when((weight > 0) & ~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or uncapped_weight is None:
            return tokens_per_weight
        tokens_per_weight = (budget * total_tokens - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped
