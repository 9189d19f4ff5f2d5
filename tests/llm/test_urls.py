from samplekit.llm.urls import canonical_url
from tests.support import frame, collect_sorted_tuples

# Synthetic paths and query strings, mapped to their canonical forms.
NORMALISATION_CASES = {
    "": "/",
    "/a/./b/../c": "/a/c",
    "/a/b/..": "/a/",
    "/a/.": "/a/",
    "/../../a": "/a",
    "/a//b/": "/a//b/",
    "/a../.b/...": "/a../.b/...",
    "/a/%2e%2E/b": "/b",
    "/%7Euser/%41%5a%61%7a%30%2d%5F": "/~user/AZaz0-_",
    "/a%2fb%c3%a9%40%5b%60": "/a%2Fb%C3%A9%40%5B%60",
    "/%2541": "/%2541",
    "/100%/%zz%4": "/100%/%zz%4",
    "?%62=%3d&a=../x&utm%5Fsource=y": "/?a=../x&b=%3D",
}


def test_normalises_percent_encoding_and_dot_segments(spark):
    rows = [(suffix, f"https://site.example{suffix}") for suffix in NORMALISATION_CASES]
    result_df = frame(spark, "tail string, url string", rows).selectExpr(
        "tail", canonical_url("url")
    )
    assert dict(collect_sorted_tuples(result_df.toDF("tail", "url"))) == {
        suffix: f"site.example{canonical}"
        for suffix, canonical in NORMALISATION_CASES.items()
    }
