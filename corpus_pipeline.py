"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Stages preserve all input columns, including extra ones; the last stage adds ``copy``. Nulls in any column and
duplicate rows are allowed, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.contamination import drop_contaminated
from tillhouse.llm.lines import remove_boilerplate
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tillhouse.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_model
from tillhouse.llm.simhash import drop_similar_texts
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts score lowest."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources and recompute ``n_chars`` for modified texts.

    A document is dropped only if removing lines leaves it blank. Texts that were already null or empty are kept, as is
    the first copy of an article syndicated across ten or more sources.
    """
    packed_df = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    # Clear the text inside the struct to avoid shuffling it twice.
    packed_df = packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned_df = remove_boilerplate(packed_df, site="source", min_sites=10)
    is_modified = F.col("n_removed_lines") > 0
    text = F.col("text")
    n_chars = F.when(is_modified, F.length(text)).otherwise(F.col("row.n_chars"))
    updated_row = F.col("row").withField("text", text).withField("n_chars", n_chars)
    return (
        cleaned_df.filter(~is_modified | text.rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash group and drop duplicate rows. Texts with no words form a single group."""
    return drop_similar_texts(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to roughly the input size with cyclic source weights 5, 2, 1 and at most three copies per document."""
    packed_df = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    mixed_df = mix_sources(
        packed_df,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=1.0,
        max_repeats=3,
    )
    return mixed_df.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, de-duplicate and mix a corpus.")
    parser.add_argument(
        "corpus",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
