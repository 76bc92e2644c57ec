"""Removal of byte strings of LENGTH bytes that stand more than once, by suffix arrays.

Most of a corpus stands once, so texts are first cut at anchors that depend on
the content alone: the smallest hash of ANCHOR bytes in each window of LENGTH.
Equal windows have equal anchors, and an anchor that stands once rules out all
of its windows.  The text around repeated anchors is dealt into shards by
anchor.  Each shard sorts its suffixes and takes the common prefixes of
neighbours.  Texts that are equal around an anchor travel and are sorted once.

An anchor that stands too often for one shard, as in a notice that a third of
the documents hold, is never gathered: the 64-bit hashes of its windows are
dealt to buckets by value, each window once or twice per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.chunks import CHUNKS_PER_BUCKET, PACKED, in_chunks, packed, per_bucket, per_chunk, rolling, table

LENGTH = 400
ANCHOR = 128
SHARD_BYTES = 2 << 20
# Windows whose anchors are searched at once; places within must fit in 24 bits.
AT_ONCE = 1 << 21

# Rows hold the text around an anchor, or the hashes of windows that belong to a bucket.
CONTEXTS = "anchor bigint, bucket int, chunk int, places binary, context binary, windows binary"
ANSWERS = "bucket int, places binary, runs binary, windows binary"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of a byte array and each suffix's rank (Larsson and Sadakane).

    Suffixes are sorted by eight bytes, then by twice as many in each round;
    only groups that are still equal are sorted again, by the ranks of what follows.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + size]
    order = np.argsort(key)
    # Suffixes cut short by the end have the smallest rank after it.
    rank = np.full(size + 1, -1)
    places, known, step = np.arange(size), key[order], 8
    if size < 8 or (key[-8:] & np.uint64(0xFF) == 0).any():
        known, step = text[np.argsort(text, kind="stable")], 1
        order = np.argsort(text, kind="stable")
    while True:
        first = np.r_[True, known[1:] != known[:-1]]
        start = places[np.flatnonzero(first)][np.cumsum(first) - 1]
        rank[order[places]] = start
        alone = first & np.r_[first[1:], True]
        places = places[~alone]
        if not len(places):
            return order, rank[:-1]
        suffix = order[places]
        # Both ranks in one number, which sorts faster than two.
        pair = rank[suffix] * (size + 1) + rank[np.minimum(suffix + step, size)] + 1
        sort = np.argsort(pair)
        order[places], known = suffix[sort], pair[sort]
        step *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each sorted suffix and the one before it (0 for the first).

    By Kasai's rule a suffix shares at most one byte less with its neighbour
    than the suffix one place to the left.  Where the bytes before the two
    neighbours are equal it is exactly one less, so bytes are compared only at
    the starts of such runs.
    """
    size = len(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(size)
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] > 0) & (text[before[1:] - 1] == text[:-1])
    begin = np.flatnonzero(~follows)
    shared = np.zeros(len(begin), np.int64)
    open_ = np.flatnonzero(before[begin] >= 0)
    while len(open_):
        a, b = begin[open_] + shared[open_], before[begin[open_]] + shared[open_]
        inside = np.maximum(a, b) < size
        same = inside & (text[np.minimum(a, size - 1)] == text[np.minimum(b, size - 1)])
        open_ = open_[same]
        shared[open_] += 1
    run = np.cumsum(~follows) - 1
    return np.maximum(shared[run] - (at - begin[run]), 0)[order]


def repeated_windows(contexts: list[bytes]) -> list[np.ndarray]:
    """For each context, which of its windows of LENGTH bytes also stand elsewhere in the list."""
    text = np.frombuffer(b"".join(contexts), np.uint8)
    ends = np.cumsum([len(c) for c in contexts]).tolist()
    own = np.ones(len(text), bool)
    for end in ends:
        own[end - LENGTH + 1 : end] = False
    order, _ = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order) < LENGTH)
    again = np.zeros(len(text), bool)
    again[order] = (np.bincount(group, own[order]) > 1)[group]
    again &= own
    return [again[end - len(c) : end - LENGTH + 1] for c, end in zip(contexts, ends)]


class Bytes:
    """The texts of a chunk as one byte array, in order of their ids."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = docs["id"].to_pylist()
        self.texts = [(t or "").encode("utf-8", "surrogatepass") for t in docs["text"].to_pylist()]
        self.ends = np.cumsum([len(t) for t in self.texts], dtype=np.int64)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchor hash, first and last start of the windows that share an anchor."""
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        width = LENGTH - ANCHOR + 1
        for low in range(0, len(data) - LENGTH + 1, AT_ONCE):
            part = data[low : low + AT_ONCE + LENGTH - 1]
            hashes = rolling(part.astype(np.uint64) + np.uint64(1), ANCHOR)
            keys = hashes & np.uint64(0xFFFFFFFFFF000000) | np.arange(len(hashes), dtype=np.uint64)
            rows = np.full(-(-len(keys) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
            rows[: len(keys)] = keys
            rows = rows.reshape(-1, width)
            ahead = np.minimum.accumulate(rows, 1).reshape(-1)
            behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].reshape(-1)
            count = len(keys) - width + 1
            anchor = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFF)).astype(np.int64)
            # No window reaches over the end of its document.
            inside = np.zeros(count + 1, np.int64)
            ends = self.ends - low
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                if end - LENGTH >= max(start, 0) and start < count:
                    inside[max(start, 0)] += 1
                    inside[min(end - LENGTH + 1, count)] -= 1
            inside = inside[:-1].cumsum() > 0
            first = np.r_[True, anchor[1:] != anchor[:-1]] | np.r_[True, inside[1:] != inside[:-1]]
            starts = np.flatnonzero(first)
            lasts = np.r_[starts[1:], count] - 1
            own = inside[starts]
            yield hashes[anchor[starts[own]]], starts[own] + low, lasts[own] + low

    def windows(self) -> Iterator[tuple[int, np.ndarray]]:
        """Hashes of the windows at all starts, also those that reach over an end, and the first start of each part."""
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        for low in range(0, len(data) - LENGTH + 1, AT_ONCE):
            yield low, rolling(data[low : low + AT_ONCE + LENGTH - 1].astype(np.uint64) + np.uint64(1), LENGTH)

    def starts_of(self, wanted: np.ndarray) -> np.ndarray:
        """Starts of the windows whose hashes are in the sorted array ``wanted``."""
        found = [np.empty(0, np.int64)]
        if len(wanted):
            # Most windows are ruled out by the first bits of their hash.
            maybe = np.zeros(1 << 22, bool)
            maybe[wanted >> np.uint64(42)] = True
            for low, hashes in self.windows():
                at = np.flatnonzero(maybe[hashes >> np.uint64(42)])
                at = at[wanted[np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)] == hashes[at]] + low
                found.append(at[self.ends[np.searchsorted(self.ends, at, "right")] - at >= LENGTH])
        return np.concatenate(found)


def _all_runs(texts: Bytes) -> tuple[np.ndarray, ...]:
    parts = list(texts.runs()) or [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    return tuple(map(np.concatenate, zip(*parts)))


def _keys(packed_keys: list[bytes]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(k, np.uint64) for k in packed_keys)])


def _answer_contexts(groups: list[dict[bytes, list]]) -> pa.Table:
    """Windows that stand more than once among the contexts of an anchor, sent back to their chunks."""
    rows, single = [], []
    for g in groups:
        open_ = any(sum(len(p) for _, p in where) == 8 for where in g.values())
        single += [c for c in g if open_ and len(g) > 1]
    again = dict(zip(single, repeated_windows(single))) if single else {}
    for g in groups:
        for context, where in g.items():
            if sum(len(p) for _, p in where) > 8:
                runs = np.array([0, len(context) - LENGTH + 1])
            elif context in again:
                runs = np.flatnonzero(np.diff(np.r_[False, again[context], False].astype(np.int8)))
            else:
                continue
            rows += [(chunk, places, runs.tobytes(), None) for chunk, places in where if len(runs)]
    return table(rows, ANSWERS)


def _answer_windows(sent: list[tuple[int, bytes]]) -> pa.Table:
    """Windows of a bucket that stand more than once, sent back to each chunk that has them."""
    distinct, counts = np.unique(_keys([k for _, k in sent]), return_counts=True)
    often = distinct[counts > 1]
    found = [(chunk, np.intersect1d(np.frombuffer(k, np.uint64), often)) for chunk, k in sent]
    return table([(chunk, None, None, k.tobytes()) for chunk, k in found if len(k)], ANSWERS)


def _answer_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers to rows of CONTEXTS that are sorted by bucket and anchor; small anchors share a shard."""
    rows = (row for batch in batches for row in zip(*(batch[name.split()[0]].to_pylist() for name in CONTEXTS.split(", "))))
    pending, size = [], 0
    for (_, bucket), same in groupby(rows, lambda row: row[:2]):
        if bucket is not None:
            yield from _answer_windows([(chunk, windows) for _, _, chunk, _, _, windows in same]).to_batches()
            continue
        group: dict[bytes, list] = {}
        for _, _, chunk, places, context, _ in same:
            group.setdefault(context, []).append((chunk, places))
        more = sum(map(len, group))
        if pending and size + more > SHARD_BYTES:
            yield from _answer_contexts(pending).to_batches()
            pending, size = [], 0
        pending.append(group)
        size += more
    yield from _answer_contexts(pending).to_batches()


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its bytes, how many are removed in how many spans, and a checksum of the rest.

    A byte is removed if a string of LENGTH bytes covers it that also starts
    anywhere else, in the same document or another.  NULL is an empty text.
    """
    dealt, buckets = in_chunks(docs, doc_id, text)
    # Contexts of an anchor that stands this often still fit in a shard.
    most = SHARD_BYTES // (2 * LENGTH - ANCHOR)

    def send_anchors(part: pa.Table) -> pa.Table:
        keys, counts = np.unique(_all_runs(Bytes(part))[0], return_counts=True)
        bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        return table(packed(part["chunk"][0].as_py(), 0, bucket, keys, counts.astype(np.int64)))

    def repeated(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
        counts = [np.frombuffer(d, np.int64) for d in rows["data"].to_pylist()]
        distinct, group = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(group, np.concatenate(counts))
        kinds = distinct[(total > 1) & (total <= most)], distinct[total > most]
        return table([(chunk, 0, kind, np.intersect1d(k, often, True).tobytes(), b"")
                      for chunk, k in zip(rows["chunk"].to_pylist(), keys) for kind, often in enumerate(kinds)])

    def send_contexts(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(part):
            return table([], CONTEXTS)
        texts = Bytes(part)
        anchors, firsts, lasts = _all_runs(texts)
        kinds = np.array(answers["kind"].to_pylist())
        chosen, crowded = (np.isin(anchors, _keys(answers.filter(pa.array(kinds == k))["keys"].to_pylist())) for k in (0, 1))
        data, found = b"".join(texts.texts), {}
        for a, first, last in zip(*(x[chosen].tolist() for x in (anchors.view(np.int64), firsts, lasts))):
            found.setdefault((a, data[first : last + LENGTH]), []).append(first)
        chunk = part["chunk"][0].as_py()
        rows = [(a, None, chunk, np.array(places).tobytes(), context, None) for (a, context), places in found.items()]
        if crowded.any():
            near = np.zeros(len(data) + 1, np.int8)
            near[firsts[crowded]] += 1
            near[lasts[crowded] + 1] -= 1
            near = near.cumsum(dtype=np.int8) > 0
            keys, counts = np.unique(np.concatenate(
                [hashes[near[low : low + len(hashes)]] for low, hashes in texts.windows()]), return_counts=True)
            # Twice is enough to tell that a window stands again in this chunk.
            keys = np.repeat(keys, np.minimum(counts, 2))
            bucket = (keys >> np.uint64(32)) * np.uint64(buckets * CHUNKS_PER_BUCKET) >> np.uint64(32)
            rows += [(None, b, chunk, None, None, k) for b, _, _, k, _ in packed(chunk, 0, bucket, keys)]
        return table(rows, CONTEXTS)

    def finish(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(part):
            return table([], RESULT)
        texts = Bytes(part)
        cover = np.zeros((int(texts.ends[-1]) if len(texts.ends) else 0) + 1, np.int32)
        around = answers.filter(answers["windows"].is_null())
        for places, runs in zip(around["places"].to_pylist(), around["runs"].to_pylist()):
            places, runs = np.frombuffer(places, np.int64), np.frombuffer(runs, np.int64).reshape(-1, 2)
            np.add.at(cover, np.add.outer(places, runs[:, 0]), 1)
            np.add.at(cover, np.add.outer(places, runs[:, 1] + LENGTH - 1), -1)
        starts = texts.starts_of(np.sort(_keys(answers["windows"].drop_null().to_pylist())))
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + LENGTH, -1)
        removed = cover.cumsum()[:-1] > 0
        rows = []
        for i, own, end in zip(texts.ids, texts.texts, texts.ends.tolist()):
            gone = removed[end - len(own) : end]
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept = np.frombuffer(own, np.uint8)[~gone].tobytes() if spans else own
            rows.append((i, len(own), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        return table(rows, RESULT)

    anchors = per_bucket(dealt.groupBy("chunk").applyInArrow(send_anchors, PACKED), repeated)
    contexts = per_chunk(dealt, anchors, send_contexts, CONTEXTS)
    answers = contexts.repartition("anchor", "bucket").sortWithinPartitions("bucket", "anchor").mapInArrow(_answer_groups, ANSWERS)
    return per_chunk(dealt, answers, finish, RESULT)
