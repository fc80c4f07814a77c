"""Column expressions shared by the text operators. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collate,
    lit,
    lower,
    make_valid_utf8,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from mapweave.functions.batch import evaluate_once
from mapweave.operators.balance import unique_column_name


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def ascii_lower(text: Column, *, strict: bool = True) -> Column:
    """Lowercase only the ASCII letters A to Z.

    With ``strict=False``, other letters may also be lowercased, but a non-ASCII word never becomes ASCII. This is
    several times faster and equivalent when comparing against ASCII words.
    """
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    if strict:
        return translated
    # Without a collation, lower() uses the system locale, and a Turkish locale maps I to a dotless i.
    lowered = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    # The Kelvin sign is the only non-ASCII character that lowercases to pure ASCII.
    return when(text.contains("\N{KELVIN SIGN}"), translated).otherwise(lowered)


def row_key() -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or shared by different texts."""
    return F.struct(
        col("doc_id").alias("doc_id"), xxhash64(sanitize_text()).alias("text_hash")
    )


def word_windows(words: Column, width: int) -> Column:
    """Build a sliding window at each word, as a struct with fields ``0``, ``1``, etc., null-padded past the end."""
    return arrays_zip(
        *(F.slice(words, i + 1, size(words)).alias(str(i)) for i in range(width))
    )


def window_words(window: Column, width: int) -> list[Column]:
    """Return the first ``width`` words of a window from :func:`word_windows`."""
    return [window[str(i)] for i in range(width)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop over an array."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns, overwriting any with the same names."""
    temp_col = unique_column_name("_fields", df)
    df = df.withColumn(temp_col, evaluate_once(struct))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
