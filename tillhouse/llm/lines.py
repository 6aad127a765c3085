"""Remove boilerplate lines that appear on many distinct sites.

A line repeated within a single site may be real content, whereas one shared by many sites is a notice, a license or
a menu. Distinct sites per line are estimated with HyperLogLog sketches, which are merged map-side before the shuffle,
so frequent lines cause no skew. Lines whose estimate is near the threshold are counted exactly.

Syndicated articles also appear on many sites. The first copy of each is preserved so that it stays in the corpus.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import left_join_results, document_key, unique_column_name
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

LINE_KEY = ["line_hash", "line_bytes"]
WHITESPACE_CHARS = " \t\r\x0b\x0c"
# An estimate is trusted only if it is more than this many standard errors from the threshold.
STANDARD_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    precision: int = 12,
    article_bytes: float = 200,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text``, and add ``n_removed_lines``.

    Text is split on line feeds, and lines are trimmed for comparison. The remaining lines, including blank ones,
    keep their content and order. Each HyperLogLog sketch has ``2 ** precision`` registers.

    A text consisting only of boilerplate has all those lines removed. If it is at least ``article_bytes`` long, it is
    treated as a syndicated article and the copy with the smallest ``doc_id`` is kept intact. Pass ``math.inf`` to
    disable this exemption.

    All rows are returned, and duplicates get the same result. Null text stays null. A document with a null site is
    cleaned but does not contribute to site counts. ``doc_id`` may be duplicated or null; nulls sort last.
    Other columns are preserved unless they share a name with the output column.
    """
    lines = materialize(hash_lines(docs, site))
    boilerplate = skew_join(
        lines,
        find_boilerplate_lines(lines, min_sites, precision),
        LINE_KEY,
        "left_semi",
    )
    key = document_key()
    mask = unique_column_name(docs, "mask")
    line_numbers = F.sort_array(F.collect_set("line_number")).alias("numbers")
    affected_docs = _exclude_original_articles(
        boilerplate.groupBy(*key, "text_lines", "text_bytes").agg(line_numbers),
        article_bytes,
    )
    removals = affected_docs.select(
        *key,
        F.size("numbers").alias("n_removed_lines"),
        _build_line_mask("numbers").alias(mask),
    )

    remaining = F.zip_with(
        F.split("text", "\n"),
        mask,
        lambda line, removed: F.when(~removed.eqNullSafe(True), line),
    )
    output_columns = {
        "text": F.coalesce(F.array_join(remaining, "\n"), "text"),
        "n_removed_lines": F.coalesce("n_removed_lines", F.lit(0)).cast("long"),
    }
    return (
        left_join_results(docs, removals, **key).withColumns(output_columns).drop(mask)
    )


def hash_lines(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return one row per non-blank line with its document key, ``line_number``, line key and hashed ``site``.

    ``text_lines`` is the document's non-blank line count, and ``text_bytes`` is its size in bytes.
    """
    key_columns = [value.alias(name) for name, value in document_key().items()]
    split_docs = docs.select(
        *key_columns,
        F.when(F.isnotnull(site), F.xxhash64(site)).alias("site"),
        F.octet_length("text").alias("text_bytes"),
        F.transform(
            F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE_CHARS))
        ).alias("lines"),
    )
    with_line_counts = split_docs.withColumn(
        "text_lines", F.size(F.array_remove("lines", ""))
    )
    # With a non-outer explode, Spark infers a non-empty filter that splits every text a second time.
    exploded = with_line_counts.select(
        "*", F.posexplode_outer("lines").alias("line_number", "line")
    )
    keyed = exploded.withColumns(
        {"line_hash": F.xxhash64("line"), "line_bytes": F.octet_length("line")}
    )
    return keyed.filter(F.col("line_bytes") > 0).drop("lines", "line")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return the ``hash_lines`` keys that appear on at least ``min_sites`` sites, with ``n_sites`` and ``is_exact``."""
    margin = math.ceil(
        STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**precision) * min_sites
    )
    n_sites = F.col("n_sites")
    sketch = F.hll_sketch_agg("site", precision)
    estimates = lines.groupBy(*LINE_KEY).agg(
        F.hll_sketch_estimate(sketch).alias("n_sites")
    )
    candidates = materialize(estimates.filter(n_sites >= min_sites - margin))

    borderline = skew_join(
        lines, candidates.filter(n_sites <= min_sites + margin), LINE_KEY, "left_semi"
    )
    verified = (
        borderline.groupBy(*LINE_KEY)
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(n_sites >= min_sites)
    )
    above_margin = candidates.filter(n_sites > min_sites + margin)
    return materialize(
        above_margin.withColumn("is_exact", F.lit(False)).union(
            verified.select("*", F.lit(True))
        )
    )


def _exclude_original_articles(affected: DataFrame, article_bytes: float) -> DataFrame:
    """Exclude the first copy of each all-boilerplate text of at least ``article_bytes`` from the documents to clean."""
    affected = materialize(affected)
    syndicated = affected.filter(
        (F.size("numbers") == F.col("text_lines"))
        & (F.col("text_bytes") >= article_bytes)
    )
    originals = syndicated.groupBy("variant").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    flagged = left_join_results(
        affected, originals, doc_id=F.col("doc_id"), variant=F.col("variant")
    )
    return flagged.filter(F.col("is_original").isNull())


def _build_line_mask(line_numbers: str) -> Column:
    """Convert ascending line numbers to a boolean mask that is true at those positions and false between them."""
    prev_numbers = F.array_prepend(
        F.slice(line_numbers, 1, F.size(line_numbers) - 1), -1
    )
    segments = F.zip_with(
        line_numbers,
        prev_numbers,
        lambda curr, prev: F.array_append(
            F.array_repeat(F.lit(False), curr - prev - 1), True
        ),
    )
    return F.flatten(segments)
