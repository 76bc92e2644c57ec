"""Exchange of fingerprints between chunks of a corpus.

Documents are dealt by id into chunks that fit in a task's memory.  Each chunk
sends its distinct keys to buckets by value, a bucket sees every chunk that has
a key, and answers go back to the chunks.  Keys travel as packed arrays, one per
chunk and bucket, and a key stands once per chunk however often its text holds
it, so a passage that a third of the documents share costs one entry per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
CHUNKS_PER_BUCKET = 4

PACKED = "bucket int, chunk int, kind int, keys binary, data binary"


def in_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """``chunk, id, text`` and the number of buckets that suits the corpus."""
    size = docs.agg(F.sum(F.octet_length(text) + F.lit(64))).first()[0] or 0
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    dealt = docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    return dealt, math.ceil(chunks / CHUNKS_PER_BUCKET)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every bit depending on all bits of the input."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive values at every start."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    up = np.full(len(values) + 1, base, np.uint64)
    down = np.full(len(values) + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * down[:-1])])
    return mixed((sums[length:] - sums[:-length]) * up[: len(values) - length + 1])


def packed(sender: int, kind: int, place: np.ndarray, keys: np.ndarray, *data: np.ndarray) -> Iterator[tuple]:
    """Rows of PACKED: the keys that belong to each bucket or chunk ``place``, with their data."""
    order = np.argsort(place, kind="stable")
    places = place[order]
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]]) if len(places) else []
    for a, b in zip(starts, [*starts[1:], len(places)]):
        part = order[a:b]
        yield int(places[a]), sender, kind, keys[part].tobytes(), b"".join(d[part].tobytes() for d in data)


def table(rows: Iterator[tuple] | list[tuple], names: str = PACKED) -> pa.Table:
    """Rows as an Arrow table of the types that ``names`` lists."""
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "binary": pa.binary(),
             "string": pa.string(), "boolean": pa.bool_()}
    fields = [f.split() for f in names.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def per_bucket(sent: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """``answer`` applied to all rows of each bucket."""
    return sent.groupBy("bucket").applyInArrow(answer, PACKED)


def per_chunk(docs: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table],
              schema: str) -> DataFrame:
    """``finish`` applied to each chunk's documents and the answers sent to it (in column ``bucket``)."""
    return docs.groupBy("chunk").cogroup(answers.groupBy("bucket")).applyInArrow(finish, schema)
