import re

import pytest

from samplekit.llm import language_id, queries
from samplekit.llm.corpus import read_table
from tests.llm.corpora import read_stored_rows
from tests.support import frame, records, collect_sorted_tuples

# Synthetic sentences, one per language.
TEXTS = {
    "en": "the weather was fine and they walked through the old town with their children",
    "de": "das wetter war schön und sie gingen mit ihren kindern durch die alte stadt",
    "fr": "le temps était beau et ils marchaient dans la vieille ville avec leurs enfants",
}


def labelled(spark, rows):
    return frame(spark, "doc_id bigint, lang string, text string", rows)


def run_language_id(spark, rows, model):
    pages = frame(spark, "page_id bigint, url string, html string", rows).repartition(3)
    clashing_columns = (
        f"'extra' AS {name}"
        for name in ("host", "vote", "prior", "declared", "language")
    )
    return records(
        language_id.identify_languages(pages.selectExpr("*", *clashing_columns), model)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, *example) for n, example in enumerate(TEXTS.items())]
    invalid_rows = [(7, None, "x"), (8, "en", None), (None, "xx", "y")]
    return language_id.fit(labelled(spark, rows + invalid_rows))


def test_prediction_uses_text_markup_and_url_signals(spark, model, as_if_large):
    rows = [
        (100 + n, f"http://a.shop.example/{n}", f"<p>{TEXTS['fr']}</p>")
        for n in range(30)
    ]
    rows += [(200 + n, f"http://h{n}.uni.co.zz/", TEXTS["de"]) for n in range(5)]
    cases = [
        (
            "de",
            "http://a.shop.example/x",
            f'<html lang="en"><p>{TEXTS["de"]}</p></html>',
        ),
        ("de", None, f"<script>{TEXTS['en']}</script><!-- {TEXTS['en']} -->sch&ouml;n"),
        ("de", None, "<HTML class=x xml:lang='DE-at'>2026</HTML>"),
        ("fr", "nonsense", '<meta content="fr-CA" http-equiv="Content-Language">'),
        ("fr", "https://user@A.Shop.example:8080/empty", None),
        ("de", "http://new.uni.co.zz/", ""),
        ("de", "http://unseen.at/", "<p>12 34</p>"),
        ("en", None, "<b>1</b> " * 100_000 + TEXTS["en"]),
        ("und", None, None),
        ("und", "http://lonely.test/", '<html lang="tlh">'),
    ]
    rows += [(n, url, html) for n, (_, url, html) in enumerate(cases)]
    predictions = run_language_id(
        spark, [*rows, rows[0], (None, None, TEXTS["en"])], model
    )
    assert len(predictions) == len(rows) + 2
    by_id = {row["page_id"]: row for row in predictions}
    assert [by_id[n]["language"] for n in range(len(cases))] == [
        case[0] for case in cases
    ]
    assert (
        by_id[4]["confidence"]
        > by_id[5]["confidence"]
        > by_id[8]["confidence"]
        == 1 / 3
    )
    assert by_id[9]["declared_language"] == "tlh"


def test_host_prior_excludes_current_page(spark, model):
    rows = [(n, "http://one.test/", TEXTS["en"] * 5) for n in range(3)]
    rows += [(9, "http://two.example/", TEXTS["de"])]
    priors = {
        row["page_id"]: row["host_prior"] for row in run_language_id(spark, rows, model)
    }
    assert priors[0] == pytest.approx((2 + 4 / 3) / (2 + 4))
    assert priors[9] == pytest.approx(1 / 3)


def test_empty_input_or_training_set(spark, model):
    assert run_language_id(spark, [], model) == []
    untrained_model = language_id.fit(labelled(spark, []))
    assert (
        run_language_id(spark, [(1, "http://a.de/", TEXTS["de"])], untrained_model)[0][
            "language"
        ]
        == "und"
    )


def test_text_only_accuracy_on_held_out_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    model = language_id.fit(docs.filter("doc_id % 2 = 0"))
    held_out_df = docs.filter("doc_id % 2 = 1")
    pages = held_out_df.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    actual = collect_sorted_tuples(
        language_id.identify_languages(pages, model).select("page_id", "language")
    )
    expected = set(read_stored_rows(small_dir, "documents", "doc_id", "lang"))
    assert len(expected.intersection(actual)) >= 0.97 * len(actual)


def test_predictions_match_language_code_in_url_path(spark, small_dir):
    page_urls = read_stored_rows(small_dir, "pages", "page_id", "url")
    expected = {
        (page_id, re.search(r"/([a-z]{2})/", url)[1]) for page_id, url in page_urls
    }
    actual = collect_sorted_tuples(
        queries.page_languages(spark, small_dir).select("page_id", "language")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.97 * len(expected)
