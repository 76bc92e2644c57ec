"""Near-duplicate documents by SimHash.

Every text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are linked, and linked texts form components.

Fingerprints are grouped so that each pair within the distance meets: of the
``BLOCKS`` eight-bit blocks, a pair ``d`` bits apart shares all but ``d``, so it
shares a key made of the others.  A group fixes all bits outside ``d`` blocks
and holds distinct fingerprints only, so its size has a bound whatever the
corpus holds: 65,536 for a distance of 2.  Inside a group, distances are counted
for 64 fingerprints at a time on vertical bit planes.  A group gives one link
per member to its local component, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components
from reelhouse.session import materialize

SHINGLE = 3
DISTANCE = 2
SEED = 42
BLOCKS = 8
# Blocks of 64 fingerprints that are compared at once, and bit planes between two looks at which are still open.
AT_ONCE = 1 << 18
PLANES_BETWEEN = 8

_LOWER_BITS = np.array([(1 << k) - 1 for k in range(65)], np.uint64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the shingles of lower-cased words (A-Z only), each counted as often as it stands.

    A text with fewer words has one shingle of all of them; one without words
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    count, digest, join = len(words) - shingle + 1, xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = words[start : min(start + (1 << 16), count) + shingle - 1]
        hashes = np.fromiter(
            (digest(join(s), SEED) for s in zip(*(part[i:] for i in range(shingle)))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``id, fp`` for every row of ``id, text``; ``fp`` holds the 64 bits as a signed number."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fp"])

    return docs.mapInArrow(printed, f"id {docs.schema['id'].dataType.simpleString()}, fp bigint")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit b of 64 fingerprints in one word: an array of 64 planes."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near_pairs(prints: np.ndarray, ends: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``i < j < ends[i]`` of fingerprints that differ in at most ``distance`` bits.

    Each fingerprint is held against words of 64 later ones.  The planes'
    differences are added up in carry-save counters that overflow one bit above
    the distance, and a word is dropped once all of its lanes have overflowed.
    """
    planes = _planes(prints)
    first, last = np.arange(len(prints)) // 64, (ends - 1) // 64
    blocks = np.where(ends - np.arange(len(prints)) > 1, last - first + 1, 0)
    upto = np.cumsum(blocks)
    width = distance.bit_length()
    begin = (1 << width) - distance - 1
    for low in range(0, int(upto[-1]) if len(upto) else 0, AT_ONCE):
        item = np.arange(low, min(low + AT_ONCE, int(upto[-1])))
        row = np.searchsorted(upto, item, "right")
        word = first[row] + item - (upto[row] - blocks[row])
        lanes = (_LOWER_BITS[np.clip(ends[row] - 64 * word, 0, 64)]
                 & ~_LOWER_BITS[np.clip(row + 1 - 64 * word, 0, 64)])
        counters = [np.full(len(row), -(begin >> k & 1) & 0xFFFFFFFFFFFFFFFF, np.uint64) for k in range(width)]
        query, bit = prints[row], np.uint64(1)
        for plane in range(64):
            if plane % PLANES_BETWEEN == 0:
                open_ = lanes != 0
                row, word, lanes, query = row[open_], word[open_], lanes[open_], query[open_]
                counters = [c[open_] for c in counters]
            carry = planes[plane][word] ^ (np.uint64(0) - ((query >> np.uint64(plane)) & bit))
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            lanes = lanes & ~carry
        at, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield row[at], word[at] * 64 + lane


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (each member's smallest known relative) after linking i with j."""
    while True:
        a, b = root[i], root[j]
        if (a == b).all():
            return root
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root != root[root]).any():
            root = root[root]


def _links(distance: int):
    """Links of fingerprints that arrive sorted by group."""

    def linked(groups: np.ndarray, nodes: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        sizes = np.diff(np.r_[starts, len(groups)])
        several = np.repeat(sizes > 1, sizes)
        nodes, prints = nodes[several], prints[several]
        sizes = sizes[sizes > 1]
        ends = np.repeat(np.cumsum(sizes), sizes)
        root = np.arange(len(nodes))
        for i, j in near_pairs(prints, ends, distance):
            root = _joined(root, i, j)
        own = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[root[own]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.dtype([("g", np.int64, 2)])), np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in batches:
            which, bits, node, fp = (batch[c].to_numpy() for c in ("which", "bits", "node", "fp"))
            key = np.empty(len(node), kept[0].dtype)
            key["g"][:, 0], key["g"][:, 1] = which, bits
            kept = [np.concatenate(x) for x in zip(kept, (key, node, fp.view(np.uint64)))]
            if len(kept[0]):
                # The last group may go on in the next batch.
                cut = int(np.flatnonzero(np.r_[True, kept[0][1:] != kept[0][:-1]])[-1])
                if cut:
                    yield linked(*(x[:cut] for x in kept))
                    kept = [x[cut:] for x in kept]
        if len(kept[0]):
            yield linked(*kept)

    return run


def near_links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all of ``node, fp`` within ``distance`` bits; ``fp`` must be distinct."""
    masks = []
    for free in combinations(range(BLOCKS), distance):
        mask = sum(0xFF << 8 * k for k in range(BLOCKS) if k not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[
        F.struct(F.lit(i).cast("long").alias("which"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])
    return (
        nodes.select("node", "fp", F.explode(keys).alias("key")).select("key.which", "key.bits", "node", "fp")
        .repartition("which", "bits").sortWithinPartitions("which", "bits")
        .mapInArrow(_links(distance), "a bigint, b bigint").distinct()
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """``id, fp, component`` for every row: the smallest id reachable over links, its own included.

    NULL and empty texts have fingerprint 0 and are linked like any other.  Rows
    without an id get the component of the ids that they are linked to, or NULL.
    """
    prints = materialize(fingerprints(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), shingle))
    nodes = materialize(prints.groupBy("fp").agg(F.min("id").alias("node")))
    links = near_links(nodes.where("node IS NOT NULL"), distance)
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("link"))
    found = connected_components(ends, "node", "link").select("node", "component")
    labels = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return prints.join(labels, "fp").select("id", "fp", "component")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The input rows of the document with the smallest id of each component, columns unchanged.

    A repeated id stays once.  Rows without an id cannot be told apart and all stay.
    """
    ids = near_duplicates(docs, doc_id, **options).where("id = component").select("id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"))
    return (
        rows.join(materialize(ids), "id").groupBy("id").agg(F.first("row").alias("row")).select("row.*")
        .unionByName(docs.where(F.col(doc_id).isNull()))
    )


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint in hexadecimal and its component."""
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
