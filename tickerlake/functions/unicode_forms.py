"""Unicode normalization, for which Spark has no built-in function."""

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(text: Column | str) -> Column:
    """Normalize text to NFC and lowercase it, preserving accents."""
    return arrow_udf(_normalize_batch, "string")(text)


def _normalize_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalized = [
        unicodedata.normalize("NFC", text).lower()
        for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)
