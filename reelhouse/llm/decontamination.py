"""Benchmark decontamination: documents that hold a passage close to a benchmark item.

A passage is a window of as many words as the item.  A window that is similar
enough shares at least one of the item's rarest shingles, so windows are laid
only where such a shingle stands.  Each window gets a SimHash fingerprint, and
fingerprints are matched on blocks of bits: two that differ in at most
``RADIUS`` bits have a block that differs in at most one, and blocks are looked
up with every such change.  What is found is verified by exact similarity of
the shingles, weighted by how often each stands in the window and in the item.

Words are lower-cased runs of letters and digits, so case and punctuation do
not hide a passage.  Empty and NULL texts and items match nothing.  Items with
fewer than ``SHINGLE`` words are one shingle of all their words.  Each distinct
row of id and text is judged by itself, also without an id.  Repeated documents
are reported once per id, repeated items once per item id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import letter_words, once, shingle_hashes
from reelhouse.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
BITS = 64
# With two blocks for each radius step but one, some block differs in one bit at most.
BLOCKS = 10
RADIUS = 2 * BLOCKS - 1


def _row_key(row_id: str, text: str) -> Column:
    """``id, text_hash``: what tells a row from others with its id or without one; never NULL itself."""
    return F.struct(F.col(row_id).alias("id"), F.xxhash64(text).alias("text_hash"))


def _least_common(size: Column) -> Column:
    """Shingles that two windows of ``size`` shingles share at SIMILARITY or more."""
    return F.ceil(size * (2 * SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _prints(shingles: DataFrame, *keys: str) -> DataFrame:
    """``keys, fp, n``: the SimHash of each group's ``shingle`` hashes, and their number.

    A bit is set if it is in more than half of the shingles.  Each sum counts
    two bits, one in its upper and one in its lower half.
    """
    sums = [f"sum(shiftrightunsigned(shingle, {j}) & {1 << 32 | 1}) AS s{j}" for j in range(32)]
    bits = [f"IF(2 * (s{j} & {(1 << 32) - 1}) > n, {1 << j}L, 0L)" for j in range(32)]
    bits += [f"IF(2 * shiftrightunsigned(s{j}, 32) > n, shiftleft(1L, {j + 32}), 0L)" for j in range(32)]
    return materialize(
        shingles.groupBy(*keys).agg(F.count("*").alias("n"), *map(F.expr, sums))
        .selectExpr(*keys, "n", " | ".join(bits) + " AS fp"))


def _blocks(prints: DataFrame, changed: bool) -> DataFrame:
    """A row for each block of bits of each fingerprint, and for each form of it with one bit changed."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    keys = [
        f"struct({i} AS block, (shiftrightunsigned(fp, {low}) & {(1 << high - low) - 1}L) ^ {change}L AS bits)"
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
        for change in [0, *([1 << j for j in range(high - low)] if changed else [])]
    ]
    return prints.selectExpr("*", f"explode(array({', '.join(keys)})) AS key")


def _item_shingles(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """A row per shingle of each item: ``item, n_words, width, shingle, offset``."""
    rows = items.select(_row_key(item_id, text).alias("item"), F.col(text).alias("text")).dropDuplicates(["item"])
    tokens = rows.select("item", once(letter_words(F.lower("text"))).alias("w"))
    lengths = range(1, SHINGLE + 1)
    width = F.least(F.size("w"), F.lit(SHINGLE))
    hashes = reduce(lambda other, k: F.when(width == k, shingle_hashes(F.col("w"), k)).otherwise(other),
                    lengths, F.array().cast("array<bigint>"))
    return tokens.where(F.size("w") > 0).select(
        "item", F.size("w").alias("n_words"), width.alias("width"), F.posexplode(hashes).alias("offset", "shingle"))


def _anchors(shingles: DataFrame) -> DataFrame:
    """The rarest shingles of each item, one of which every similar window has."""
    often = shingles.groupBy("shingle").agg(F.count("*").alias("often"))
    rank = Window.partitionBy("item").orderBy("often", "shingle", "offset")
    count = F.count("*").over(Window.partitionBy("item"))
    return (
        shingles.join(often, "shingle")
        .select("shingle", "offset", "n_words", "width", F.row_number().over(rank).alias("rank"),
                count.alias("n"))
        .where(F.col("rank") <= F.col("n") - _least_common(F.col("n")) + 1)
        .select("shingle", "offset", "n_words", "width").distinct()
    )


def _matches(docs: DataFrame, items: DataFrame, doc_id: str, text: str, item_id: str, item_text: str) -> DataFrame:
    """``doc, item, similarity, bits, start`` for every window that matches; ``doc`` and ``item`` are row keys."""
    shingles = materialize(_item_shingles(items, item_id, item_text))
    anchors = materialize(_anchors(shingles))
    # At most SHINGLE values: the lengths of shingles that the items need.
    widths = sorted(r["width"] for r in anchors.select("width").distinct().collect())
    keyed = docs.select(_row_key(doc_id, text).alias("doc"), F.col(text).alias("text"))
    tokens = keyed.select("doc", once(letter_words(F.lower("text"))).alias("w"))
    hits = [
        tokens.select("doc", F.size("w").alias("length"),
                      F.posexplode(shingle_hashes(F.col("w"), k)).alias("at", "shingle"))
        .join(anchors.where(F.col("width") == k), "shingle")
        .select("doc", "n_words", "width",
                F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("length") - F.col("n_words")))
                .alias("start"))
        for k in widths
    ]
    if not hits:
        hits = [tokens.where(F.lit(False)).select(
            "doc", *[F.lit(0).alias(c) for c in ("n_words", "width", "start")])]
    windows = materialize(
        reduce(DataFrame.unionByName, hits).distinct()
        .groupBy("doc").agg(F.collect_list(F.struct("n_words", "width", "start")).alias("windows"))
    )
    # Only the few documents with windows are split into words again, repeated rows once.
    placed = keyed.join(windows, "doc").dropDuplicates(["doc"]).select(
        "doc", once(letter_words(F.lower("text"))).alias("w"), F.explode("windows").alias("window")).select(
        "doc", "window.*", F.expr("slice(w, window.start + 1, window.n_words)").alias("w"))
    cut = reduce(lambda other, k: F.when(F.col("width") == k, shingle_hashes(F.col("w"), k)).otherwise(other),
                 widths, F.array().cast("array<bigint>"))
    spread = materialize(placed.select("doc", "n_words", "start", F.explode(cut).alias("shingle")))
    window_prints = _prints(spread, "doc", "n_words", "start")
    item_prints = _prints(shingles, "item", "n_words")
    bits = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    near = (
        _blocks(window_prints, changed=False).alias("a")
        .join(_blocks(item_prints, changed=True).alias("b"),
              (F.col("a.n_words") == F.col("b.n_words")) & (F.col("a.key") == F.col("b.key")) & (bits <= RADIUS))
        .select("a.doc", "a.n_words", "a.start", "b.item", bits.alias("bits"),
                (F.col("a.n") + F.col("b.n")).alias("both")).distinct()
    )
    in_window = spread.groupBy("doc", "n_words", "start", "shingle").agg(F.count("*").alias("here"))
    in_item = shingles.groupBy("item", "shingle").agg(F.count("*").alias("there"))
    common = F.sum(F.least("here", "there"))
    return (
        near.join(in_window, ["doc", "n_words", "start"]).join(in_item, ["item", "shingle"])
        .groupBy("doc", "item", "start", "bits", "both")
        .agg((common / (F.col("both") - common)).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
    )


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, similarity, bits, start`` for every document and item that match.

    The best window is reported: ``start`` is its first word, counted from 0,
    and ``bits`` the distance of the fingerprints.
    """
    return (
        _matches(docs, items, doc_id, text, item_id, item_text)
        .groupBy(F.col("doc.id").alias(doc_id), F.col("item.id").alias("item_id"))
        .agg(F.max(F.struct("similarity", -F.col("bits"), -F.col("start"))).alias("best"))
        .select(doc_id, "item_id", "best.similarity", (-F.col("best.col2")).alias("bits"),
                (-F.col("best.col3")).alias("start"))
    )


def clean_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The input rows of documents that match no item, with their columns unchanged.

    Rows that share an id are one document; rows without an id are one each.
    """
    def document(key: Column) -> Column:
        return F.struct(key["id"].alias("id"), F.when(key["id"].isNull(), key["text_hash"]).alias("text_hash"))

    found = materialize(
        _matches(docs, items, doc_id, "text", "item_id", "text").select(document(F.col("doc")).alias("found")).distinct())
    rows = docs.select(F.struct("*").alias("row"), document(_row_key(doc_id, "text")).alias("key"))
    return rows.join(found, F.col("key") == F.col("found"), "left_anti").select("row.*")
