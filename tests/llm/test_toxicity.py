import random

import pytest

from samplekit.llm import queries, toxicity
from samplekit.llm.corpus import read_table, sample_training_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    sentence,
    read_stored_rows,
)
from tests.support import frame, records, collect_sorted_tuples

# Synthetic toxic terms.
INSULTS = ["grumblewick", "snotrag", "pifflehorn", "clodwhistle"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_words(seed, 80)
    for _ in range(rng.randint(1, 3)):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return frame(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_toxic_text(n) if n < 80 else sentence(n, 80)) for n in range(600)]
    # Near-duplicates of one toxic document must not cause its benign words to score as toxic.
    benign_text = " ".join(f"word{n}x" for n in range(200))
    rows += [(1000 + n, f"{benign_text} snotrag {n}") for n in range(20)]
    label_rows = [(doc_id, int(doc_id < 80 or doc_id >= 1000)) for doc_id, _ in rows]
    edge_case_labels = [(2000, 0), (2001, None), (None, 1), (7, 1)]
    docs = documents(spark, [*rows, (2000, None), (2001, "unlabelled")])
    return toxicity.fit(docs, labels(spark, label_rows + edge_case_labels))


def test_detects_insults_regardless_of_case_or_position(spark, model):
    rows = [
        (1, make_toxic_text(901)),
        (2, "You,SNOTRAG!!"),
        (3, sentence(3, 50_000) + " pifflehorn clodwhistle"),
        (4, sentence(904, 300)),
        (5, "word1x word2x word3x"),
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, rows), model)
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [(4,), (5,)]


def test_edge_case_rows_score_low_and_pass_through_unchanged(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = collect_sorted_tuples(docs.select(model.score("text").alias("score")))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for (score,) in scores
    )
    assert collect_sorted_tuples(
        toxicity.drop_toxic(docs, model)
    ) == collect_sorted_tuples(docs)
    assert toxicity.drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "marks", [[], [(4, 0)], [(4, 1)]], ids=["none", "ordinary", "toxic"]
)
def test_scores_are_zero_when_training_set_lacks_a_class(spark, marks):
    docs = documents(spark, EDGE_CASE_ROWS)
    untrained_model = toxicity.fit(docs, labels(spark, marks))
    assert set(
        collect_sorted_tuples(docs.select(untrained_model.score("text").alias("score")))
    ) == {(0.0,)}


@pytest.mark.parametrize(
    "marks", [[(1, 0), (2, 1)], [(4, 0), (8, 1)]], ids=["empty", "two"]
)
def test_minimal_training_data_yields_valid_probabilities(spark, marks):
    docs = documents(spark, EDGE_CASE_ROWS)
    minimal_model = toxicity.fit(docs, labels(spark, marks))
    scores = collect_sorted_tuples(
        docs.select(minimal_model.score("text").alias("score"))
    )
    assert all(0 <= score <= 1 for (score,) in scores)


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n}") for n in range(900)]
    labels_df = frame(
        spark, "doc_id bigint, label boolean", [(n, n < 5) for n in range(900)]
    )
    samples = [
        collect_sorted_tuples(
            sample_training_texts(documents(spark, rows, n), labels_df, 20)
        )
        for n in (1, 4)
    ]
    assert samples[0] == samples[1]
    assert sorted(label for _, label in samples[0]) == [False] * 20 + [True] * 5


def test_precision_and_recall_on_held_out_documents(spark, medium_dir):
    true_labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "toxic"))
    predictions = records(queries.toxicity_scores(spark, medium_dir))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in predictions)
    held_out = [
        row for row in predictions if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives = sum(
        row["predicted"] * true_labels[row["doc_id"]] for row in held_out
    )
    assert true_positives >= 0.9 * sum(true_labels[row["doc_id"]] for row in held_out)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in held_out)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flip_expr = f"if({queries.IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    flipped_labels_df = read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, small_dir)
