"""Exact token counts of whole texts with a compiled tokenizer transducer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from .textbytes import column_bytes, slices
from .transducer import Transducer

# The transducer of this Python worker, kept between tasks: (tokenizer file, transducer).
_compiled: list = []


def transducer_of(tokenizer_json: str) -> Transducer:
    if not _compiled or _compiled[0] != tokenizer_json:
        _compiled[:] = [tokenizer_json, Transducer(tokenizer_json)]
    return _compiled[1]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer_json`` holds the contents of a byte-level BPE tokenizer file.
    One row comes back for each row of ``docs``, repeated rows included.  A
    null text counts as empty (0 bytes, 0 tokens); a null ``doc_id`` stays
    null.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = transducer_of(shared.value)
        for batch in batches:
            for part in slices(batch):
                tokens = transducer.count(part.column("text"))
                size = np.diff(column_bytes(part.column("text"))[1])
                yield pa.RecordBatch.from_arrays(
                    [pc.cast(part.column("doc_id"), pa.int64()), pa.array(size),
                     pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
