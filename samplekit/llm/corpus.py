"""Helpers for reading corpus tables and selecting the document data that operators need."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from samplekit.errors import SampleKitError
from samplekit.functions.lottery import seeded_sampling_order
from samplekit.functions.sql import named_columns
from samplekit.operators.joins import lookup_join
from samplekit.sources.scratch import get_scratch_dir

TOKENIZER_DIR = "TOKENIZER_DIR"

# Composite key that distinguishes rows with the same id but different text. Use a null-safe join.
ROW_KEY = ["doc_id", "text_hash"]

_DOC_ID_EXPR = "bigint(doc_id) AS doc_id"
_TEXT_EXPR = "coalesce(text, '')"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory shared by all executors."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise SampleKitError(f"set {TOKENIZER_DIR} to the folder that holds {name}")
    return os.path.join(directory, name)


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(_DOC_ID_EXPR, f"{_TEXT_EXPR} AS text")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return the row key, a non-null ``text`` and all input columns in a ``row`` struct.

    Nesting the input columns prevents name collisions with an operator's intermediate columns.
    """
    return docs.selectExpr(
        _DOC_ID_EXPR,
        f"xxhash64({_TEXT_EXPR}) AS text_hash",
        f"{_TEXT_EXPR} AS text",
        "struct(*) AS row",
    )


def sample_training_texts(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` of up to ``rows_per_label`` documents per label.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The ids with
    the smallest hashes are selected, so the sample is stable across partitioning and retries.
    """
    valid_labels = labels.selectExpr(_DOC_ID_EXPR, "label").dropna()
    order = seeded_sampling_order("doc_id", "training")
    label_counts = valid_labels.groupBy("label").agg(*named_columns(size="count(*)"))
    # Prefilter to ids likely to rank near the top, keeping the shuffle small even for common labels.
    with_counts = lookup_join(valid_labels, label_counts, ["label"], spread_by="doc_id")
    candidates = with_counts.filter(
        f"{order.position} * size < {2 * rows_per_label + 50:d}"
    )
    sorted_ids_expr = f"sort_array(collect_set(struct({order.ticket}, doc_id))).doc_id"
    ids_by_label = candidates.groupBy("label").agg(
        *named_columns(ids=f"slice({sorted_ids_expr}, 1, {rows_per_label})")
    )
    sampled_ids = ids_by_label.selectExpr("explode(ids) AS doc_id", "label")
    sample = lookup_join(texts(docs), sampled_ids, ["doc_id"], spread_by="text")
    return sample.select("text", "label").distinct()
