"""From raw documents to token ids: the cleaning stages of a training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.
Null and empty texts pass every filter and produce no tokens; long texts are not truncated; exact
duplicate rows are removed during near deduplication; and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from samplekit.llm import (
    bpe,
    decontamination,
    line_dedup,
    near_dedup,
    queries,
    toxicity,
)
from samplekit.llm.corpus import read_table
from samplekit.runs import Run
from samplekit.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines repeated across many documents and update ``n_chars`` if present."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = col("n_dropped") > 0
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    return line_dedup.drop_repeated_lines(docs).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.load_benchmark_items(spark, sf_dir)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ``ids``, token count and SHA-256 of the decoded text."""
    vocabulary = queries.load_vocabulary()
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenise),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read.

    Results are written to ``output_dir``, by default a new directory in ``spark.checkpoint.dir``.
    Rerunning with the same directory skips completed stages.
    """
    pipeline_run = Run(spark, "corpus_pipeline", output_dir)
    pipeline_run.fix_design(sources=sf_dir, stages=[name for name, _ in STAGES])
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if (table := pipeline_run.table(name)).exists:
            docs = table.read()
        else:
            docs = pipeline_run.publish(name, stage(spark, docs, sf_dir))
            pipeline_run.record("stage_finished", stage=name, rows=docs.count())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source_dir", help="folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source_dir, output_dir=arguments.output_dir)
