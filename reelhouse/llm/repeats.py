"""Removal of word passages that stand earlier in the corpus.

Two equal windows of WINDOW words at any two places share an anchor: the places
COVER modulo PERIOD are a difference cover, so some shift below PERIOD takes
both windows' starts to cover places, and the shorter hash windows that start
there agree.  Hashes of these anchors are exchanged first.  Only windows around
an anchor that stands twice are then hashed in full and exchanged to find each
one's first place in the corpus.  Windows are compared by 64-bit hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from reelhouse.llm.chunks import PACKED, in_chunks, packed, per_bucket, per_chunk, rolling, table

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"


class Words:
    """The words of a chunk's documents in order of their ids, as one sequence."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = docs["id"].to_pylist()
        self.words = [(t or "").encode("utf-8", "surrogatepass").split() for t in docs["text"].to_pylist()]
        self.ends = np.cumsum([len(w) for w in self.words], dtype=np.int64)
        self.size = int(self.ends[-1]) if len(self.ends) else 0
        self.codes = np.fromiter(
            (c for w in self.words for c in map(xxhash.xxh64_intdigest, w)), np.uint64, self.size)
        self.doc = np.repeat(np.arange(len(self.words)), [len(w) for w in self.words])
        self.place = np.arange(self.size) - (self.ends - [len(w) for w in self.words])[self.doc]

    def starts(self, length: int) -> np.ndarray:
        """Starts of windows of ``length`` words inside one document."""
        at = np.arange(max(self.size - length + 1, 0))
        return at[self.doc[at] == self.doc[at + length - 1]]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        at = self.starts(ANCHOR)
        at = at[np.isin(self.place[at] % PERIOD, COVER)]
        return at, rolling(self.codes, ANCHOR)[at]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _read(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sender, key and data (64-bit, as many as there are for a key) of all packed rows."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
    data = [np.frombuffer(d, np.int64).reshape(-1, len(k)) for k, d in zip(keys, rows["data"].to_pylist())]
    sender = np.repeat(np.array(rows["chunk"].to_pylist(), np.int64), [len(k) for k in keys])
    return sender, np.concatenate([*keys, np.empty(0, np.uint64)]), np.concatenate(data, 1) if data else np.empty((1, 0))


def _known(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(keys), bool)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys


def _answers(answers: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, np.uint64)] + [np.frombuffer(k, np.uint64) for k in answers["keys"].to_pylist()]))


def deduplicated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, how many are removed, and a checksum of the rest.

    A word is removed if a window covers it whose words also start earlier: in
    a document with a smaller id, or before it in the same document.  Windows
    are judged on the whole input.  NULL is an empty text; documents that share
    an id or have none are ordered by their text.
    """
    dealt, buckets = in_chunks(docs, doc_id, text)

    def send_anchors(part: pa.Table) -> pa.Table:
        keys, counts = np.unique(Words(part).anchors()[1], return_counts=True)
        chunk = part["chunk"][0].as_py()
        return table(packed(chunk, 0, _bucket(keys, buckets), keys, counts.astype(np.int64)))

    def repeated(rows: pa.Table) -> pa.Table:
        sender, keys, counts = _read(rows)
        _, group = np.unique(keys, return_inverse=True)
        often = np.bincount(group, counts[0])[group] > 1
        return table(packed(0, 0, sender[often], keys[often]))

    def candidates(words: Words, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Windows around repeated anchors: their starts and hashes."""
        at, keys = words.anchors()
        at = at[_known(keys, _answers(answers))]
        near = np.zeros(words.size + 1, np.int64)
        np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
        np.add.at(near, at + 1, -1)
        starts = words.starts(WINDOW)
        starts = starts[near.cumsum()[starts] > 0]
        return starts, rolling(words.codes, WINDOW)[starts] if len(starts) else np.empty(0, np.uint64)

    def send_windows(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(part):
            return table([])
        words = Words(part)
        starts, keys = candidates(words, answers)
        keys, first = np.unique(keys, return_index=True)
        lowest = -(1 << 63)
        ids = np.array([lowest if i is None else i for i in words.ids], np.int64)[words.doc[starts[first]]]
        chunk = part["chunk"][0].as_py()
        return table(packed(chunk, 0, _bucket(keys, buckets), keys, ids))

    def not_first(rows: pa.Table) -> pa.Table:
        """To each chunk, the windows that start earlier in another chunk."""
        sender, keys, ids = _read(rows)
        order = np.lexsort((sender, ids[0], keys))
        keys, sender = keys[order], sender[order]
        later = np.r_[False, keys[1:] == keys[:-1]]
        return table(packed(0, 1, sender[later], keys[later]))

    def finish(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(part):
            return table([], RESULT)
        words = Words(part)
        kinds = np.array(answers["kind"].to_pylist())
        starts, keys = candidates(words, answers.filter(pa.array(kinds == 0)))
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), bool)
        again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        again |= _known(keys, _answers(answers.filter(pa.array(kinds == 1))))
        cover = np.zeros(words.size + 1, np.int64)
        np.add.at(cover, starts[again], 1)
        np.add.at(cover, starts[again] + WINDOW, -1)
        removed = cover.cumsum()[:-1] > 0
        rows = []
        for i, own, end in zip(words.ids, words.words, words.ends.tolist()):
            gone = removed[end - len(own) : end]
            kept = [w for w, g in zip(own, gone.tolist()) if not g] if gone.any() else own
            rows.append((i, len(own), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return table(rows, RESULT)

    anchors = per_bucket(dealt.groupBy("chunk").applyInArrow(send_anchors, PACKED), repeated)
    later = per_bucket(per_chunk(dealt, anchors, send_windows, PACKED), not_first)
    return per_chunk(dealt, anchors.unionByName(later), finish, RESULT)
