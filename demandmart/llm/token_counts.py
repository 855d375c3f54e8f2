"""Token counts of whole texts under a public tokenizer file.

Texts are cut at spaces and line breaks, where no token can continue: the tokenizer drops
white space, and neither its normalisation nor its special strings reach across it.  Each
distinct run is encoded once per batch; only lengths leave the task.  Short runs are remembered;
long ones, such as whole texts without spaces, are not, so memory doesn't follow the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandmart.llm.common import text_slices

#: Characters encoded in one call; runs whose token count a task remembers, and characters of such a run, at most.
CALL_CHARS, REMEMBERED, SHORT = 1 << 20, 500_000, 32


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a file, once per worker process; Spark runs one task per core, so the
    library's own threads stay off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _encode_lengths(tokenizer, runs: list[str], lengths: dict[str, int]) -> None:
    """Add the token count of each run, in calls of about equal size."""
    call: list[str] = []
    size = 0
    for k, run in enumerate(runs):
        call.append(run)
        size += len(run)
        if size >= CALL_CHARS or k == len(runs) - 1:
            encoded = tokenizer.encode_batch_fast(call, add_special_tokens=False)
            lengths.update(zip(call, map(len, encoded)))
            call, size = [], 0


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Special strings inside a text count as the one token that the library makes of them; none
    are added.  Null and empty texts have no bytes and no tokens.  One row per row of ``docs``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, lengths = load_tokenizer(path), {"": 0}
        for batch in batches:
            for part in text_slices(batch, max_bytes=8 << 20):
                texts = [(t.as_py() or "").replace("\n", " ").split(" ") for t in part.column("text")]
                new = list({run for runs in texts for run in runs if run not in lengths})
                _encode_lengths(tokenizer, new, lengths)
                totals = pa.array([sum(map(lengths.__getitem__, runs)) for runs in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), totals], ["doc_id", "n_bytes", "n_tokens"])
                for run in new:
                    if len(run) > SHORT:
                        del lengths[run]
                if len(lengths) > REMEMBERED:
                    lengths = {"": 0}

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema)
