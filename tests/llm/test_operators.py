"""Corpus operators against brute-force versions on small invented documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import (
    chunks, decontamination, jobs, licenses, mixing, ppm, quality, repeats, simhash, suffixes, tokens,
)
from reelhouse.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Invented prose with copies, shared passages, odd spaces and empty texts."""
    rnd = random.Random(5)
    vocabulary = ["the", "of", "and"] + ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    shared = prose(90)
    texts = [None, "", " \n\t ", "one", "two words", "a\x0bb\x0cc", "x " * 300, "é" * 500,
             "MIT License", "under the Apache License\nGeneral public  license", "a#b $ 5% <tag> line\nline\n\nline"]
    texts += [prose(rnd.randint(20, 300)) for _ in range(30)]
    texts += [prose(40) + " " + shared + "\n" + prose(30) for _ in range(6)]
    texts += [texts[15], texts[15].upper(), texts[16] + " end", shared, shared + shared]
    return [(i, t, "en", None if i % 7 == 6 else f"s{i % 7 % 4}", len(t or "")) for i, t in enumerate(texts)]


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 20_000)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def test_quality_counts(docs):
    got = _by_id(quality.quality_report(docs))
    for i, text, *_ in ROWS:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {j for k, w in enumerate(windows) if often[w] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_good_documents_keep_their_columns_whatever_their_names(docs):
    odd = docs.withColumn("w", F.lit(1)).withColumn("n_words", F.lit("x")).withColumn("row", F.lit(None).cast("int"))
    good = quality.good_documents(odd)
    assert good.columns == odd.columns
    assert {r.doc_id for r in good.collect()} == {i for i, r in _by_id(quality.quality_report(docs)).items() if r.kept}


def test_license_phrases_and_notices(spark, docs):
    got = _by_id(licenses.license_report(docs))
    assert (got[8].n_base, got[8].first_word, got[8].base_labels, got[8].score) == (1, 0, "mit", 1.0)
    assert (got[9].n_base, got[9].first_word, got[9].last_word, got[9].base_labels) == (2, 2, 4, "apache,gpl")
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].labels) == (0, 0, None, "")
    notice = dict((label, text) for label, _, text in licenses.NOTICES if label == "bsd")["bsd"]
    text = "word " * 77 + notice.upper().replace(" ", "\n").replace("SOURCE", "SRC") + " word" * 50
    found = licenses.license_report(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert found.labels == "bsd" and licenses.CONTAINMENT <= found.score < 1


def test_near_duplicate_components(docs):
    prints = {}
    for i, text, *_ in ROWS:
        words = WORD.findall(_lower(text or ""))
        shingles = [" ".join(s) for s in zip(words, words[1:], words[2:])] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
    got = _by_id(simhash.duplicate_report(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", label[i]) for i in prints}
    assert {r.doc_id for r in simhash.one_of_each(docs).collect()} == set(label.values())


def test_bit_planes_find_every_near_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 4, np.uint64)
    prints = np.unique(np.concatenate([base[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (4, 60), np.uint64))]).ravel())
    ends = np.repeat([100, len(prints)], [100, len(prints) - 100])
    found = {(int(a), int(b)) for i, j in simhash.near_pairs(prints, ends, 2) for a, b in zip(i, j)}
    assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, ends[i])
                     if int(prints[i] ^ prints[j]).bit_count() <= 2}


def test_benchmark_passages_are_found_and_clean_documents_stay(spark, docs):
    clean, host = ROWS[20][1], ROWS[21][1].split()
    item = " ".join(random.Random(9).choices("pq rs tu vw xy z0 12 34 5é".split(), k=40))
    near = " ".join(item.split()[1:])
    held = [(100, " ".join(host[:5]) + "\n" + item.upper().replace(" ", ", ") + " " + " ".join(host[5:])),
            (101, "start " + near), (102, clean), (103, None), (104, " ".join(item.split()[:20]))]
    found = decontamination.contaminated(
        spark.createDataFrame(held, "doc_id int, text string"),
        spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "short one")], "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 7), (101, 7)}
    assert {r.doc_id: r.start for r in found}[100] == 5
    nothing = docs.where("false")
    assert decontamination.contaminated(docs, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert decontamination.contaminated(nothing, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_repeated_rows_and_missing_ids_do_not_hide_a_benchmark_passage(spark):
    rnd = random.Random(4)
    first, second, third = (" ".join("".join(rnd.choices("abcde", k=6)) for _ in range(30)) for _ in range(3))
    held = spark.createDataFrame(
        [(1, "start " + first)] * 2 + [(2, "start " + second), (None, "so " + first), (None, third + " end"),
                                       (None, "clean"), (3, "clean"), (4, first), (4, "other text")],
        "doc_id int, text string")
    items = spark.createDataFrame([(7, first), (8, second), (8, second), (8, "x y z"), (None, third)], "item_id int, text string")
    found = decontamination.contaminated(held, items).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted(
        [(1, 7), (2, 8), (None, 7), (None, None), (4, 7)], key=str)
    assert {r.similarity for r in found} == {1.0}
    assert sorted(map(str, (r.doc_id for r in decontamination.clean_documents(held, items).collect()))) == ["3", "None"]


def test_mix_meets_its_targets(docs):
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in ROWS}
    source = {i: s for i, _, _, s, _ in ROWS}
    total = Counter()
    for i in size:
        total[source[i]] += size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    full = set()
    while True:
        level = (1.5 * sum(total.values()) - sum(2 * total[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and level * weight[s] > 2 * total[s]}
        if not more:
            break
        full |= more
    target = {s: 2 * total[s] if s in full else level * weight[s] for s in order}
    got, taken = _by_id(mixing.mix_report(docs)), Counter()
    for i, r in got.items():
        assert r["size"] == size[i] and r.taken <= 2 * size[i] and r.target == pytest.approx(target[source[i]])
        taken[source[i]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_notices_match_as_sets_of_words(spark):
    # Invented notices: whole, broken, and with words that all licenses share.
    texts = [
        "released under the Apache License", "released under the license of the vendor", "Released under the MIT License",
        "This work is licensed under the GNU General Public License, version 2.0", "Licensed under CC BY 4.0", None, "",
        "the license " * 20 + "under the mit\n # released", "licensed under apache " + "x " * 40 + "license version 2 0",
        "Redistribution and use in source or binary forms, without modification, are permitted provided that "
        "the following terms and conditions are met"]
    texts += [" ".join(random.Random(i).choices("licensed under the apache license version 2 0 mit released gnu x".split(), k=30))
              for i in range(20)]
    got = _by_id(licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for i, text in enumerate(texts):
        words, labels = re.findall("[a-z0-9]+", (text or "").lower()), set()
        for label, names, notice in licenses.NOTICES:
            notice = re.findall("[a-z0-9]+", notice.lower())
            for start in range(0, len(words), len(notice)):
                block = set(words[start:start + 2 * len(notice)])
                if block >= set(names.split()) and len(block & set(notice)) >= licenses.CONTAINMENT * len(set(notice)) - 1e-9:
                    labels.add(label)
        labels |= {label for phrase, label in licenses.PHRASES if f" {phrase} " in f" {' '.join(words)} "}
        assert got[i].labels == ",".join(sorted(labels)), text


def test_token_files_round_trip(docs, tmp_path):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    got, start = _by_id(tokens.token_report(docs, jobs.tokenizer_file(), str(tmp_path / "tokens"))), 0
    for i, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [tokens.END]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_are_encoded_as_in_their_text():
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    plain = Tokenizer.from_file(jobs.tokenizer_file())
    odd = ["", " a", "a ", "\n", "\na", "a\n", "a  b", "a\n\nb", "a\n b", "a \nb", "\ta\tb", "don't 's", "x\xa0 y", "a\r\nb",
           "  ", "a\x1cb", "<|endoftext|> d", "hello <|endoftext|> world", "x<|endoftext|>", "12 345.67 $$ ab", "中文 字"]
    for text, ids in zip(odd, encoder.encode(pa.array(odd)), strict=True):
        expected = plain.encode(text, add_special_tokens=False).ids + [tokens.END]
        assert ids.tolist() == expected, repr(text)


def test_encoder_memory_is_bounded_by_its_slices(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(tokens, "MOST_WORDS", 500)
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    plain = Tokenizer.from_file(jobs.tokenizer_file())
    # Invented texts: common words return after many others, one text is longer than a slice.
    texts = [None, "", *(f"the word{i} of a{i * i}b\nand  {i}" if i % 9 == 0 else f"the word{i} of a{i * i}b\nand {i}" for i in range(900)),
             " ".join(f"long{i}" for i in range(400)), "the last of all", None]
    found, most = [], 0
    for ids in encoder.encode(pa.array(texts)):
        found.append(ids.tolist())
        most = max(most, len(encoder.words))
    assert found == [plain.encode(t or "", add_special_tokens=False).ids + [tokens.END] for t in texts]
    assert most <= 500 + 400


def test_wavelet_matrix_access_rank_select():
    values = np.random.default_rng(1).integers(0, 40, 1500).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values, 6).to_bytes())
    assert (matrix.tokens() == values).all()
    places = np.flatnonzero(values == 7)
    assert [matrix.access(i) for i in range(0, 1500, 37)] == values[::37].tolist()
    assert matrix.rank(7, 1000) == (values[:1000] == 7).sum() and matrix.rank(63, 1500) == 0
    assert [matrix.select(7, n) for n in range(len(places))] == places.tolist()
    with pytest.raises(IndexError):
        matrix.select(7, len(places))


def test_repeated_passages(docs):
    got, seen = _by_id(repeats.deduplicated(docs)), set()
    for i, text, *_ in ROWS:
        words, covered = WORD.findall(text or ""), set()
        for k in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[k : k + repeats.WINDOW])
            if window in seen:
                covered.update(range(k, k + repeats.WINDOW))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (
            len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest())


@pytest.mark.parametrize("shard", [suffixes.SHARD_BYTES, 1000])
def test_repeated_bytes(docs, monkeypatch, shard):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", shard)
    texts = {i: (t or "").encode() for i, t, *_ in ROWS}
    often = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    got = _by_id(suffixes.without_repeats(docs))
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if often[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(text), gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_texts_around_a_common_notice_are_not_gathered(spark, monkeypatch):
    # Invented letters around a notice that every document holds; two documents also share what follows it.
    rnd = random.Random(8)
    letters = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    notice, tail = letters(390), letters(300)
    texts = [letters(500) + notice + (tail if i in (3, 41) else letters(300)) for i in range(60)]
    sent, per_chunk = [], suffixes.per_chunk
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(suffixes, "per_chunk", lambda *args: sent.append(per_chunk(*args)) or sent[-1])
    got = _by_id(suffixes.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert {i: r.n_removed for i, r in got.items() if r.n_removed} == {3: 690, 41: 690}
    gathered = sent[0].groupBy("anchor").agg(F.sum(F.length("context")).alias("size")).agg(F.max("size")).first()[0]
    assert (gathered or 0) <= 10_000


@pytest.mark.parametrize("text", [b"banana", b"a", b"a" * 40, b"mississippi\0\0", b"abcab" * 30])
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order, _ = suffixes.suffix_array(data)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == expected
    shared = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])]
    assert suffixes.common_prefixes(data, order).tolist() == [0, *shared]


def test_language_model_scores(docs):
    tokens_of = {i: WORD.findall(_lower(t or "")) + [None] for i, t, *_ in ROWS}
    counts = Counter(w for i, ws in tokens_of.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, r in _by_id(ppm.scored(docs)).items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens_of[i]), sum(w in counts for w in tokens_of[i]), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens_of[i]))
        assert r.score < 0


def test_model_scores_equal_a_byte_by_byte_model(docs):
    texts = {i: bytes(4) + (t or "").encode() + b"\0" for i, t, *_ in ROWS}
    follows = {}
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for at in range(4, len(text)):
                for order in range(5):
                    follows.setdefault(text[at - order:at], Counter())[text[at]] += 1

    def chance(text, at):
        product, excluded = 1.0, set()
        for order in range(4, -1, -1):
            left = {b: n for b, n in follows.get(text[at - order:at], {}).items() if b not in excluded}
            if left:
                both = sum(left.values()) + len(left)
                if text[at] in left:
                    return product * left[text[at]] / both
                product *= len(left) / both
                excluded |= left.keys()
        return product / (256 - len(excluded))

    for i, r in _by_id(ppm.scored(docs)).items():
        assert r.score == pytest.approx(sum(math.log10(chance(texts[i], at)) for at in range(4, len(texts[i])))), i


def test_chances_of_all_bytes_add_up_to_one():
    training = [random.Random(i).choices(range(97, 101), k=50) for i in range(20)]
    strings, _, often = ppm._strings([bytes(t) for t in training])
    pairs = np.zeros((256, 256))
    np.add.at(pairs, (strings >> np.uint64(8) & np.uint64(255), strings & np.uint64(255)), often)
    for context in (b"\0\0\0\0", b"abca", b"zabc", b"zzab", b"zzzz"):
        asked = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        known, counts = ppm._summed([strings, asked], [often, np.zeros(256)])
        chances = 10 ** ppm.log_chances(known, counts, pairs)[np.searchsorted(known, asked)]
        assert chances.sum() == pytest.approx(1)


def test_scoring_holds_little_more_than_a_part_of_the_strings(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [rng.integers(97, 123, 1 << 16).astype(np.uint8).tobytes() for _ in range(64)]
    tracemalloc.start()
    for part in ppm._slices(texts):
        ppm._strings(texts[part])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6
    strings, _, often = ppm._strings(texts[:2])
    pairs = rng.integers(1, 9, (256, 256)).astype(float)
    distinct, counts = ppm._summed([strings], [often * (strings % np.uint64(3) > 0)])
    whole = ppm.log_chances(distinct, counts, pairs)
    monkeypatch.setattr(ppm, "PART_STRINGS", 1_000)
    asked, log_chances = [], ppm.log_chances
    monkeypatch.setattr(ppm, "log_chances", lambda s, *rest: asked.append(len(s)) or log_chances(s, *rest))
    assert (ppm.chances_in_parts(distinct, counts, pairs) == whole).all()
    assert sum(asked) == len(distinct) and max(asked) < 2_000
