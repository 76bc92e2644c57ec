"""Language-model score of every document by prediction by partial matching.

The model is a trie of byte contexts: how often each byte followed each context
of up to four bytes in the training documents.  A byte is predicted from the
longest context; if it never followed that, the model escapes to the next
shorter one, where the bytes that the longer one knows are excluded, and at last
to equal chances for all bytes that never stand in training.  The escape chance
of a context is the number of its distinct followers over that number plus its
count.

Counts and scores are worked out where the contexts' last two bytes are dealt,
and each chunk of documents gets back the scores of just the byte strings that
it holds.  Only the counts of contexts of one byte and none, at most 65,536
numbers, are sent to every task; the rest of the model is never gathered in one
place, so it may grow with the corpus.  A unigram word model is scored along the
way as a base line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.chunks import PACKED, in_chunks, mixed, packed, per_bucket, per_chunk, table
from reelhouse.session import materialize

ORDERS = (4, 3, 2, 1, 0)
FOLDS, HELD_OUT = 7, 2
# Documents whose bytes are sorted at once: their number must fit in 24 bits.
SLICE_BYTES = 1 << 20
# Strings whose chances are worked out at once, unless more have two bytes of context in common.
PART_STRINGS = 1 << 18

END = np.uint64(xxhash.xxh64_intdigest(b" end "))
RESULT = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_sum double, score double"


def is_held_out(doc_id: int | None) -> bool:
    """Whether the document is left out of training; a document without an id is not."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


def pair_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """How often each byte (column) follows each byte (row) in the training documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for s in _slices(texts := [t for i, t in zip(*_texts(batch)) if not is_held_out(i)]):
                data = np.frombuffer(b"\0" + b"".join(t + b"\0" for t in texts[s]), np.uint8).astype(np.uint16)
                total += np.bincount(data[:-1] << 8 | data[1:], minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    # At most one row per pair of bytes.
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect())
    pairs = np.zeros(1 << 16)
    pairs[[r["pair"] for r in rows]] = [r["n"] for r in rows]
    return pairs.reshape(256, 256)


def log_chances(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the chance of each string's last byte after the bytes before it.

    ``strings`` are distinct, sorted numbers of ORDERS[0] + 1 bytes; ``counts``
    says how often each stands in training, 0 for those to be scored only.
    Strings with two bytes of context in common must come together in one call.
    ``pairs`` has the counts for shorter contexts, as from :func:`pair_counts`.
    """
    chance, open_ = np.zeros(len(strings)), np.ones(len(strings), bool)
    longer = None
    for order in ORDERS:
        at = strings & np.uint64((1 << 8 * (order + 1)) - 1)
        if order > 1:
            ends, at = np.unique(at, return_inverse=True)
            count = np.bincount(at, counts, len(ends))
        else:
            ends, count = np.arange(256 ** (order + 1), dtype=np.uint64), pairs.ravel() if order else pairs.sum(0)
        contexts, context = np.unique(ends >> np.uint64(8), return_inverse=True)
        total = np.bincount(context, count, len(contexts))
        kinds = np.bincount(context, count > 0, len(contexts))
        left, new = total[context[at]], kinds[context[at]]
        if longer is not None:
            # Followers that the longer context knows are taken out of this one's counts.
            its_ends, its_count, its_context, its_at = longer
            here = count[np.searchsorted(ends, its_ends & np.uint64((1 << 8 * (order + 1)) - 1))]
            known = its_count > 0
            left = left - np.bincount(its_context, here * known)[its_context[its_at]]
            new = new - np.bincount(its_context, known)[its_context[its_at]]
        both = left + new
        seen = open_ & (count[at] > 0)
        chance[seen] += np.log10(count[at][seen] / both[seen])
        open_ &= ~seen
        escape = open_ & (both > 0)
        chance[escape] += np.log10(new[escape] / both[escape])
        longer = ends, count, context, at
    chance[open_] -= np.log10(256 - kinds[context[at]][open_])
    return chance


def chances_in_parts(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """:func:`log_chances` for a part of the strings at a time, to hold less in memory."""
    context = (strings >> np.uint64(8)).astype(np.uint16)
    order = np.argsort(context, kind="stable")
    upto = np.cumsum(np.bincount(context, minlength=1 << 16))
    ends = upto[(np.diff(upto // PART_STRINGS, append=-1) != 0) & (upto > 0)]
    chances, start = np.empty(len(strings)), 0
    for end in ends:
        part = order[start:end]
        chances[part] = log_chances(strings[part], counts[part], pairs)
        start = end
    return chances


def _strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (string, text) pairs as two arrays sorted by string, and how often each stands.

    Every text starts after zero bytes and is closed by one.
    """
    reach = ORDERS[0]
    data = np.frombuffer(b"".join(bytes(reach) + t + b"\0" for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    doc = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(doc)) + reach * (doc + 1)
    keys = doc.astype(np.uint64)
    for back in range(reach + 1):
        keys |= data[at - back].astype(np.uint64) << np.uint64(24 + 8 * back)
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first] >> np.uint64(24), (keys[first] & np.uint64(0xFFFFFF)).astype(np.int64), np.diff(np.r_[first, len(keys)])


def _slices(texts: list[bytes]):
    """Index ranges of texts that together have about SLICE_BYTES."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t) + 64
        if size >= SLICE_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([np.empty(0, np.uint64), *keys]), np.concatenate([np.empty(0), *counts])
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct))


def _texts(part: pa.Table | pa.RecordBatch) -> tuple[list, list[bytes]]:
    return part["id"].to_pylist(), [(t or "").encode("utf-8", "surrogatepass") for t in part["text"].to_pylist()]


def _words(text: bytes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter((*map(xxhash.xxh64_intdigest, words), END), np.uint64, len(words) + 1)


def scored(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the model's and the base line's log10 probability of its text.

    Documents whose id's checksum leaves HELD_OUT modulo FOLDS are scored but
    not learned from.  NULL is an empty text, of which only the end is scored.
    """
    dealt, buckets = in_chunks(docs, doc_id, text)
    pairs = pair_counts(docs, doc_id, text)

    def bucket(keys: np.ndarray, kind: int) -> np.ndarray:
        # Contexts with the same last two bytes meet in one bucket.
        keys = mixed(keys >> np.uint64(8) & np.uint64(0xFFFF)) if kind else keys
        return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)

    def count(part: pa.Table) -> pa.Table:
        ids, texts = _texts(part)
        learned = np.array([not is_held_out(i) for i in ids])
        words = [_words(t) for t in texts]
        rows, chunk = [], part["chunk"][0].as_py()
        keys, counts = _summed(words, [np.full(len(w), float(k)) for w, k in zip(words, learned)])
        rows += packed(chunk, 0, bucket(keys, 0), keys, counts)
        parts = []
        for s in _slices(texts):
            strings, doc, often = _strings(texts[s])
            parts.append(_summed([strings], [often * learned[s][doc]]))
        keys, counts = _summed(*zip(*parts))
        return table(rows + list(packed(chunk, 1, bucket(keys, 1), keys, counts)))

    def answer(rows: pa.Table) -> pa.Table:
        found = []
        for kind in (0, 1):
            own = rows.filter(pa.array(np.array(rows["kind"].to_pylist()) == kind))
            keys = [np.frombuffer(k, np.uint64) for k in own["keys"].to_pylist()]
            if not keys:
                continue
            distinct, total = _summed(keys, [np.frombuffer(d, np.float64) for d in own["data"].to_pylist()])
            value = chances_in_parts(distinct, total, pairs) if kind else total
            for chunk, k in zip(own["chunk"].to_pylist(), keys):
                found.append((chunk, 0, kind, k.tobytes(), value[np.searchsorted(distinct, k)].tobytes()))
            if kind == 0:
                # To no chunk: this bucket's training tokens and distinct words.
                found.append((-1, 0, 2, b"", np.array([total.sum(), (total > 0).sum()]).tobytes()))
        return table(found)

    answers = materialize(per_bucket(dealt.groupBy("chunk").applyInArrow(count, PACKED), answer))
    sums = [np.frombuffer(r["data"]) for r in answers.where("bucket = -1").select("data").toLocalIterator()]
    tokens, distinct = (int(x) for x in sum(sums, np.zeros(2)))

    def finish(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(part):
            return table([], RESULT)
        ids, texts = _texts(part)
        known = []
        for kind in (0, 1):
            own = answers.filter(pa.array(np.array(answers["kind"].to_pylist()) == kind))
            keys = np.concatenate([np.frombuffer(k, np.uint64) for k in own["keys"].to_pylist()])
            values = np.concatenate([np.frombuffer(d, np.float64) for d in own["data"].to_pylist()])
            order = np.argsort(keys)
            known.append((keys[order], values[order]))
        (words, counts), (strings, chances) = known
        scores = []
        for s in _slices(texts):
            own, doc, often = _strings(texts[s])
            scores.append(np.bincount(doc, chances[np.searchsorted(strings, own)] * often, len(texts[s])))
        scores = np.concatenate(scores)
        rows = []
        for i, text, score in zip(ids, texts, scores.tolist()):
            c = counts[np.searchsorted(words, _words(text))]
            rows.append((i, is_held_out(i), len(c), int((c > 0).sum()), tokens, float(np.log10(c + 1).sum()), score))
        return table(rows, RESULT)

    scores = per_chunk(dealt, answers.where("bucket >= 0"), finish, RESULT)
    unit = F.log10(F.lit(float(tokens + distinct + 1)))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                         (F.col("base_sum") - F.col("n_tokens") * unit).alias("base_score"), "score")
