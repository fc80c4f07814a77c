"""Text normalisation for matching names and addresses."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    trim,
    when,
)

from mapweave.functions.batch import as_column, batch_function


@batch_function("string")
def _normalize_nfc(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    nfc_texts = [
        unicodedata.normalize("NFC", text) for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(nfc_texts, pa.string()).take(encoded.indices)


def normalize(text: Column | str) -> Column:
    """Normalise text to NFC, lowercase it, collapse ASCII whitespace and trim. Return null if the result is empty.

    Spark has no Unicode normalisation, so a Python UDF handles it. Only non-ASCII text is sent to the UDF.
    """
    text = as_column(text)
    nfc_text = coalesce(
        _normalize_nfc(when(octet_length(text) > length(text), text)), text
    )
    return nullif(trim(regexp_replace(lower(nfc_text), r"\s+", " ")), lit(""))
