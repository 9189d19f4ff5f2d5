"""Queries that run each operator on its full table with production settings.

Large outputs, such as texts and token ids, are reported as digests.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, sha2

from samplekit.llm import (
    bpe,
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    sharding,
    token_store,
    toxicity,
)
from samplekit.llm.corpus import new_shared_path, read_table, get_tokenizer_path
from samplekit.llm.ordering import with_prefix_sums
from samplekit.sources.scratch import materialise

N_SHARDS = 40
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
N_NEIGHBOURS = 20
IS_QUERY = "vec_id % 20 = 0"
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def load_vocabulary() -> bpe.Vocabulary:
    """Load the production vocabulary."""
    return bpe.Vocabulary.load(get_tokenizer_path(RANK_FILE))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark as question-answer pairs."""
    return decontamination.as_completion_items(read_table(spark, data_dir, "benchmark"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out a quarter of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 contiguous shards of nearly equal byte size."""
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    shard_columns = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return assignments.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary()
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        expr("bigint(size(ids)) AS n_tokens"),
        expr("sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def orc_token_files(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Round-trip token ids through ORC and return each document's offset, length and checksum."""
    path = path or new_shared_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, path, get_tokenizer_path(TOKENIZER_FILE), end_id=END_ID
    )

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
            "int64",
        )

    tokens = token_store.read_tokens(spark, path)
    digests = materialise(
        tokens.select("doc_id", "n_tokens", checksum("ids").alias("ids_crc32"))
    )
    with_offsets = with_prefix_sums(digests, digests.columns, start="n_tokens")
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's language and evidence, using a text model trained on the documents."""
    model = language_id.fit(read_table(spark, data_dir, "documents"))
    return language_id.identify_languages(read_table(spark, data_dir, "pages"), model)


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(IS_QUERY), vectors, N_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicate_groups(docs).drop("text_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest scores."""
    docs = read_table(spark, data_dir, "documents")
    metrics = ("bm25", "question_overlap", "answer_overlap")
    return decontamination.find_leaks(
        docs, load_benchmark_items(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        *(f"coalesce(array_max(leaks.{name}), 0) AS {name}" for name in metrics),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    score = train_toxicity_model(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select("doc_id", score)
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.REJECT_THRESHOLD}D) AS predicted",
    )
