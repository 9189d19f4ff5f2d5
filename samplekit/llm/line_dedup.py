"""Deduplicate boilerplate lines across documents, such as notices, menus and licence headers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from samplekit.functions.sql import named_columns
from samplekit.llm.corpus import ROW_KEY, with_row_key
from samplekit.operators.joins import lookup_join, null_safe_join
from samplekit.sources.scratch import materialise

_LINES_EXPR = r"split(text, '\n')"
_STRIPPED_LINE_EXPR = r"btrim(line, ' \t\n\u000B\u000C\r')"
# Lowercase A-Z only. For ASCII lines, ``lower`` is equivalent and much faster.
_LOWERCASE_LINE_EXPR = (
    "if(octet_length(line) = length(line), lower(line), "
    f"translate(line, '{ascii_uppercase}', '{ascii_lowercase}'))"
)


def drop_repeated_lines(
    docs: DataFrame, *, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_dropped`` and the input ``row``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that appears in ``min_documents`` or more documents is dropped
    everywhere except in the document with the largest id. The remaining lines keep their order.

    Null or empty text counts as one empty line and is returned unchanged. Texts are never
    truncated. Rows with the same id count as one document, but all are returned. Rows with a null
    id have repeated lines removed but do not count as documents. All input columns, regardless of
    name, are preserved in the ``row`` struct. Empty input produces empty output.
    """
    keyed_docs = with_row_key(docs)
    lines = materialise(_hash_lines(keyed_docs, min_length))
    repeated_lines = (
        lines.groupBy("line_hash")
        .agg(*named_columns(n_documents="count(DISTINCT doc_id)", keeper="max(doc_id)"))
        .filter(f"n_documents >= {min_documents:d}")
        .drop("n_documents")
    )
    dropped_positions = (
        lookup_join(lines, repeated_lines, ["line_hash"], spread_by="doc_id, position")
        .filter("NOT doc_id <=> keeper")
        .groupBy(*ROW_KEY)
        .agg(*named_columns(dropped="collect_set(position)"))
    )
    annotated_docs = null_safe_join(
        keyed_docs.drop("text"), dropped_positions, ROW_KEY, "left"
    )
    return _reassemble_documents(annotated_docs.selectExpr("*", "row.text AS text"))


def _hash_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    """Hash lines of at least ``min_length`` to 128 bits, as 64-bit hashes collide at web scale."""
    return (
        keyed_docs.selectExpr(*ROW_KEY, "text")
        .selectExpr(*ROW_KEY, f"posexplode({_LINES_EXPR}) AS (position, line)")
        .selectExpr(*ROW_KEY, "position", f"{_STRIPPED_LINE_EXPR} AS line")
        .filter(f"length(line) >= {min_length:d}")
        .selectExpr(
            *ROW_KEY, "position", f"unhex(md5({_LOWERCASE_LINE_EXPR})) AS line_hash"
        )
    )


def _reassemble_documents(annotated_docs: DataFrame) -> DataFrame:
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
    return annotated_docs.selectExpr("*", f"{_LINES_EXPR} AS lines").selectExpr(
        "doc_id",
        rf"if(dropped IS NULL, text, array_join({remaining_lines}, '\n')) AS text",
        "bigint(if(text IS NULL, 1, size(lines))) AS n_lines",
        "bigint(if(dropped IS NULL, 0, size(dropped))) AS n_dropped",
        "row",
    )
