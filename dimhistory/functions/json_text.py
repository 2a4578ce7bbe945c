"""Preserve the raw text of JSON values, which Spark's parser would normalize (1.10 to 1.1)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    when,
)

from dimhistory.functions.logic import let

# Matches a string literal, a structural character, or the text between them.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^"{}\[\],:]++'
_JSON_WHITESPACE = " \t\r\n"


def may_contain_number_or_nested_value(document: Column) -> Column:
    """Cheaply check for a number, array or object value. Only false positives are possible."""
    return document.rlike(r'"\s*+:\s*+[-\d\[{]')


def stringify_json_values(document: Column) -> Column:
    """Quote the raw text of each non-string, non-null top-level value in a valid JSON object."""

    def rewrite_document(tokens: Column) -> Column:
        def rewrite_segments(positions: Column) -> Column:
            def rewrite_segment(pos: Column, index: Column) -> Column:
                """Return a top-level delimiter and the text up to the next one, quoting values."""
                num_tokens = coalesce(get(positions, index + 1), size(tokens)) - pos - 1
                text = array_join(F.slice(tokens, pos + 2, num_tokens), "")
                value = let(btrim(text, lit(_JSON_WHITESPACE)), _as_string)
                return concat(
                    tokens[pos], when(tokens[pos] == ":", value).otherwise(text)
                )

            return array_join(transform(positions, rewrite_segment), "")

        return let(_top_level_delimiter_positions(tokens), rewrite_segments)

    return let(regexp_extract_all(document, lit(_TOKEN_PATTERN), 0), rewrite_document)


def _top_level_delimiter_positions(tokens: Column) -> Column:
    """Return the token positions of the outermost braces and the top-level colons and commas."""

    def make_state(pos: Column, depth: Column, positions: Column) -> Column:
        return struct(
            pos.alias("place"), depth.alias("depth"), positions.alias("marks")
        )

    def scan_token(acc: Column, token: Column) -> Column:
        is_open = token.isin("{", "[")
        is_close = token.isin("}", "]")
        depth = acc["depth"] + is_open.cast("int")
        is_delimiter = (depth == 1) & (is_open | is_close | token.isin(":", ","))
        positions = when(is_delimiter, array_append(acc["marks"], acc["place"]))
        return make_state(
            acc["place"] + 1,
            depth - is_close.cast("int"),
            positions.otherwise(acc["marks"]),
        )

    initial_state = make_state(lit(0), lit(0), array().cast("array<int>"))
    return aggregate(tokens, initial_state, scan_token)["marks"]


def _as_string(value: Column) -> Column:
    quoted = btrim(to_json(array(value)), lit("[]"))
    return when(value.startswith('"') | (value == "null"), value).otherwise(quoted)
