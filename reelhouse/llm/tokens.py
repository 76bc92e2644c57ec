"""Token files: whole texts encoded with a public tokenizer, stored as wavelet matrices.

The output is a Parquet folder with one row per shard.  A shard holds
consecutive documents in ascending id order: their ids and lengths, and the
tokens of all as one wavelet matrix, which gives single tokens, counts and
places without decoding the shard.  Spark's writer commits the files, so lost
tasks are repeated without trace and any file system that Spark writes will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.wavelet import WaveletMatrix
from reelhouse.session import materialize, stage_folder

END = 2
SHARD_TOKENS = 1 << 21
# Text that is encoded at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
# Words that an encoder keeps before it drops those that its latest slice doesn't have.
MOST_WORDS = 400_000

# All characters of Unicode's white space, and the four ASCII separators.
_TWO_SPACES = (r"[\t-\r\x1c-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2}")

SCHEMA = "part int, before bigint, doc_ids array<bigint>, lengths array<bigint>, matrix binary"


class Encoder:
    """Encodes batches of texts with a byte-level tokenizer, and keeps the ids of words that it has met.

    Such a tokenizer joins no characters across a space between two visible
    characters, so words have ids of their own there.  Texts with white space
    in a row, or with the string of a special token, are encoded in one piece.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.in_one_piece = "|".join([_TWO_SPACES, *map(re.escape, special)])
        vocabulary = self.tokenizer.get_vocab()
        self.bits = max(*vocabulary.values(), END).bit_length()
        self.kind = np.uint16 if self.bits <= 16 else np.uint32
        # Each character of a byte-level token stands for one byte.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.words, self.ids = pa.array([], pa.string()), np.empty(0, self.kind)
        self.starts = self.ends = np.empty(0, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all distinct ``words``, each with its space or line break, and where each word's start and end."""
        pieces = pc.if_else(pc.starts_with(words, "\n"), words, pc.binary_join_element_wise(" ", words, ""))
        sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False)
        # A lone space or line break would meet the next word's white space, so its id is put at the end.
        alone = sizes == 1
        ids = self._ids("".join(pieces.filter(pa.array(~alone)).to_pylist()))
        ends = np.zeros(len(sizes), np.int64)
        ends[~alone] = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(sizes[~alone])) + 1
        starts = np.zeros(len(sizes), np.int64)
        starts[~alone] = np.r_[0, ends[~alone]][:-1]
        for at in np.flatnonzero(alone):
            starts[at], ids = len(ids), np.append(ids, self._ids(pieces[int(at)].as_py()))
            ends[at] = len(ids)
        return ids, starts, ends

    def _joined(self, word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The first ``sizes`` ids of each known ``word``, one after the other."""
        upto = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[word] - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)]

    def _keep(self, word: np.ndarray) -> None:
        """Forget all known words but these."""
        sizes = (self.ends - self.starts)[word]
        self.words, self.ids, self.ends = self.words.take(pa.array(word)), self._joined(word, sizes), np.cumsum(sizes)
        self.starts = self.ends - sizes

    def _known(self, words: pa.Array) -> np.ndarray:
        """Where all distinct ``words`` stand among the known ones, after new ones are learned."""
        at = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().astype(np.int64)
        new = at < 0
        if new.any():
            if len(self.words) + new.sum() > MOST_WORDS:
                self._keep(at[~new])
                at[~new] = np.arange(len(self.words))
            at[new] = len(self.words) + np.arange(new.sum())
            learned = words.filter(pa.array(new))
            ids, starts, ends = self._pieces(learned)
            self.words = pa.concat_arrays([self.words, learned])
            self.starts = np.append(self.starts, starts + len(self.ids))
            self.ends = np.append(self.ends, ends + len(self.ids))
            self.ids = np.append(self.ids, ids)
        return at

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text (NULL: empty) with the end id, worked out slice by slice."""
        upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
        start = 0
        for end in np.flatnonzero(np.diff(upto // SLICE_BYTES, append=-1)) + 1:
            yield from self._encoded(texts[start:end])
            start = end

    def _encoded(self, texts: pa.Array) -> list[np.ndarray]:
        texts = pc.fill_null(texts, "")
        lines = pc.binary_join_element_wise("\n", texts, "")
        whole = pc.match_substring_regex(lines, self.in_one_piece)
        # A line break stays with the word after it.
        lines = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "\n", lines), "\n", " \n"), " ")
        words = lines.flatten().dictionary_encode()
        word = self._known(words.dictionary)[words.indices.to_numpy()]
        # Each text starts with the empty word before its first line break, which has no ids.
        first = lines.offsets.to_numpy()[:-1] - lines.offsets[0].as_py()
        sizes = (self.ends - self.starts)[word]
        sizes[first] = 0
        tokens = self._joined(word, sizes)
        # The added line break of each text gives its place to the end id of the text before.
        begin = np.cumsum(sizes)[first]
        tokens[begin] = END
        tokens = np.append(tokens[1:], self.kind(END))
        found = np.split(tokens, begin[1:])
        for at in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[at] = np.append(self._ids(texts[int(at)].as_py()), self.kind(END))
        return found


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """The encoder of a tokenizer; a Python worker keeps it for its next tasks."""
    return Encoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every text (NULL: empty) and write the token files to the new folder ``path``.

    ``tokenizer_file`` is read here and sent along, so executors need no copy.
    Repeated ids keep all their rows, next to each other.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(definition), TaskContext.get().partitionId()
        ids, coded, held, before = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            tokens = np.concatenate(coded)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(c) for c in coded]], pa.list_(pa.int64())),
                pa.array([WaveletMatrix.of(tokens, encoder.bits).to_bytes()], pa.binary()),
            ], ["part", "before", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            for i, c in zip(batch["id"].to_pylist(), encoder.encode(batch["text"])):
                ids.append(i)
                coded.append(c)
                held += len(c)
                if held >= SHARD_TOKENS:
                    yield shard()
                    before += held
                    ids, coded, held = [], [], 0
        if ids:
            yield shard()

    (docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(shards, SCHEMA).write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the token files of ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian 32-bit numbers.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = WaveletMatrix.from_bytes(row["matrix"]).tokens().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["before"] + starts), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64()),
                ], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = materialize(spark.read.parquet(path).mapInArrow(
        digests, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = found.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shift"))
    return found.join(shifts, "part").select(
        "doc_id", (F.col("start") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32")


def token_report(docs: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write the token files, by default to a new shared folder, and read their digests back."""
    spark = docs.sparkSession
    path = path or stage_folder(spark)
    write_tokens(docs, path, tokenizer_file)
    return read_tokens(spark, path)
