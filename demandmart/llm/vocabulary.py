"""Look up the parts of short strings in a word table of any size.

The table stays in Spark: each string's possible words are joined to it, and only those that it
holds come back, so a rare word counts like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
#: Letters of the longest word that is looked for inside a string.
LONGEST = 24


def _parts(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("string").to_pylist():
                low = text.lower()
                words = {letters[i:j] for letters in LETTERS.findall(low) for i in range(len(letters))
                         for j in range(i + shortest, min(i + LONGEST, len(letters)) + 1)}
                yield pa.RecordBatch.from_arrays([pa.array([text] * len(words), pa.string()), pa.array(list(words), pa.string())], ["string", "word"])

    return run


def known_words(strings: DataFrame, table: DataFrame, shortest: int = 1) -> DataFrame:
    """For every distinct ``string`` of ``strings`` (none null), the words of ``table`` (``word``, unique,
    and a number ``n``) that runs of its letters hold anywhere, as ``known``, a list of ``word, n``."""
    distinct = strings.select("string").distinct()
    found = distinct.mapInArrow(_parts(shortest), "string string, word string").join(table, "word")
    known = found.groupBy("string").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    return distinct.join(known, "string", "left").withColumn("known", F.coalesce("known", F.array().cast(known.schema["known"].dataType)))
