"""Vector code compression: each vector becomes one byte for each of its parts.

Vectors of integers are cut into equal parts, and every part position has a
codebook of typical parts, fitted by rounds of assigning parts to their nearest
entry and averaging.  Parts fall into coarse grid cells.  For a cell, the entries
that can be nearest to some point of its box are worked out once and remembered:
an entry whose least distance to the box exceeds another one's largest distance is
dominated there.  Only the remembered entries are then compared exactly, so codes
equal those of a full comparison.

Codebooks are small (entries x vector length), so they travel with each task;
parts are counted and summed in the tasks before Spark adds the sums up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.vectors import usable
from reelhouse.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
CELL_BITS = 5
MOST_CELLS = 1 << 18
# Squared distances of larger components would not fit in 64 bits.
LARGEST = float(1 << 18)


def cut(vectors: pa.Array, parts: int) -> np.ndarray:
    """Integer parts of a list array, as ``vector, part, component``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), parts, -1)


class Coder:
    """Finds the nearest codebook entry of parts and remembers the entries worth a look in each grid cell."""

    def __init__(self, books: np.ndarray) -> None:
        self.books = books  # part, entry, component
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sizes = np.empty(0, np.int64)
        self.lists = np.empty((0, self.books.shape[1]), np.uint8)

    def _learn(self, cells: np.ndarray) -> None:
        """Remember the entries that are not dominated across the box of each cell ``part, corner...``."""
        low = (cells[:, 1:] << CELL_BITS)[:, None]
        high = low + (1 << CELL_BITS) - 1
        book = self.books[cells[:, 0]]
        least = ((book - np.clip(book, low, high)) ** 2).sum(-1)
        most = (np.maximum(abs(book - low), abs(book - high)) ** 2).sum(-1)
        useful = least <= most.min(1, keepdims=True)
        # Useful entries first, in ascending order.
        self.lists = np.concatenate([self.lists, np.argsort(~useful, axis=1, kind="stable").astype(np.uint8)])
        self.sizes = np.concatenate([self.sizes, useful.sum(1)])

    def _rows(self, cells: np.ndarray) -> np.ndarray:
        """Row of each cell in the remembered lists."""
        keys = np.ascontiguousarray(cells).view(f"V{cells.shape[1] * cells.itemsize}").ravel()
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        names = [k.tobytes() for k in distinct]
        if len(self.known) > MOST_CELLS:
            self._forget()
        new = [i for i, name in enumerate(names) if name not in self.known]
        for block in range(0, len(new), 4096):
            some = new[block:block + 4096]
            self.known.update(zip((names[i] for i in some), range(len(self.sizes), len(self.sizes) + len(some))))
            self._learn(cells[first[some]])
        return np.array([self.known[name] for name in names], np.int64)[inverse]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every part, both ``vector, part``; ties go to the lower entry."""
        n, k, _ = parts.shape
        flat = parts.reshape(n * k, -1)
        place = np.tile(np.arange(k), n)
        rows = self._rows(np.column_stack([place, flat >> CELL_BITS]))
        sizes = self.sizes[rows]
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(n * k), sizes)
        entry = self.lists[rows[owner], np.arange(len(owner)) - starts[owner]]
        apart = ((flat[owner] - self.books[place[owner], entry]) ** 2).sum(1)
        best = np.minimum.reduceat(apart, starts)
        hits = np.flatnonzero(apart == best[owner])
        hits = hits[np.r_[True, np.diff(owner[hits]) > 0]]
        return entry[hits].reshape(n, k), best.reshape(n, k)


def _batches(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), 2048):
            piece = batch.slice(start, 2048)
            yield piece, cut(piece["vector"], parts)


def averaged(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(books)
        total = np.zeros((parts * entries, width + 1), np.int64)
        for _, cuts in _batches(batches, parts):
            found = (coder.nearest(cuts)[0] + np.arange(parts) * entries).ravel()
            np.add.at(total, found, np.column_stack([cuts.reshape(-1, width), np.ones(len(found), np.int64)]))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))),
             pa.array(total[used].ravel())], ["entry", "component", "total"])

    added = rows.mapInArrow(sums, "entry bigint, component bigint, total bigint").groupBy(
        "entry", "component").agg(F.sum("total").alias("total"))
    total = np.zeros((parts * entries, width + 1), np.int64)
    for r in added.collect():  # at most one row for each number of the codebooks
        total[r["entry"], r["component"]] = r["total"]
    count = total[:, -1:]
    means = total[:, :-1] // np.maximum(count, 1)
    return np.where(count > 0, means, books.reshape(-1, width)).reshape(books.shape)


def fit(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``part, entry, component`` of the rows ``id, vector``.

    They start as the parts of the vectors with the smallest ids.  Of fewer
    vectors than ``entries``, every one gives an entry.
    """
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = cut(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts).swapaxes(0, 1)
    for _ in range(rounds):
        books = averaged(rows, books)
    return books


def coded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``id, label, code, error``: one byte for each part, and the squared distance to what the code stands for."""
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(books)
        for batch, cuts in _batches(batches, parts):
            entry, apart = coder.nearest(cuts)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array([e.tobytes() for e in entry.astype(np.uint8)], pa.binary()),
                 pa.array(apart.sum(1))], ["id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code binary, error bigint")


def compressed(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
               label: str = "label") -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    ``code`` is hexadecimal, ``label_error`` adds the errors up over equal
    labels (NULLs together; NULL if the sum exceeds 64 bits), and the checksum
    is over all codebook numbers.  Vectors that are NULL, hold NULL or
    non-finite components or components of 2^18 and more, or differ in length
    from the first one, are left out.  Repeated rows and ids each keep their
    rows.  An empty table gives no rows.  Other columns are ignored.
    """
    table = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows, length = usable(table, "id", "vector", LARGEST, PARTS)
    if not length:
        books = np.zeros((PARTS, 0, 0), np.int64)
        codes = coded(rows.limit(0), books)
    else:
        books = fit(rows)
        codes = materialize(coded(rows, books))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
