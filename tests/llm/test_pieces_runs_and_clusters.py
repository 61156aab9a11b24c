"""SentencePiece coding, periodic runs and centroid clustering on small rows made up for the tests."""

import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import centroids, jobs, periodic_runs, piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, id string, runs string, ids string"
VECTORS = "vec_id long, embedding array<float>, cluster string, id string, distance string"


def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_pieces_equal_the_library(spark, library):
    rng = random.Random(5)
    texts = [None, "", " ", "  ", " a", "a\n\n  b ", "a▁b▁", "<s> </s> <unk> <0x41>", "日本語 テスト", "\x00 ﻿🙂🙂", " " * 700 + "the",
             "never" * 40 + "happen" * 40, "word " * 30_000, "".join(rng.choices("etaoinshrdlu", k=20_000))]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for letters in ("ab ", "etaoin shrdlu", "Az09+/", "\t\n é€😀")
              for _ in range(100)]
    rows = [*enumerate(texts), (5, texts[5])]
    coded = piece_bpe.encode_texts(docs(spark, rows), MODEL)
    got = sorted((r.doc_id, r.ids, r.text) for r in piece_bpe.decode_texts(coded, MODEL).collect())
    assert got == sorted((i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in rows)
    assert piece_bpe.encode_texts(docs(spark, []), MODEL).count() == 0


def test_any_ids_decode_like_the_library(library):
    model, rng = piece_bpe.PieceModel(MODEL), random.Random(6)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(32_000), 1, 28705]) for _ in range(rng.randint(0, 8))]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids), ids


def all_runs(words, least=24, periods=3):
    """Every maximal stretch with a smallest period, by comparing all words at all lags."""
    found = []
    for lag in range(1, len(words) // periods + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            length = end - at + lag
            if length >= max(least, periods * lag) and not any(s <= at and at + length <= s + n for s, n, _ in found):
                found.append((at, length, lag))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def stretches(rng):
    """A text of stretches that repeat once, almost often enough, or often."""
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices(rng.choice(["ab", "abc", "abcdefghijklmnop"]), k=rng.randint(1, 14))
        words += [unit[i % len(unit)] for i in range(int(len(unit) * rng.choice([1, 2, 2.9, 3, 3.1, 7])))]
    return words


def test_runs_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [stretches(rng) for _ in range(400)]
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs(spark, [(i, " \n".join(w)) for i, w in enumerate(texts)])).collect()}
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, words in enumerate(texts):
        runs = all_runs(words)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeats)


def test_runs_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a\x0bb c  d"), (5, "x " * 23), (6, "x " * 24), (6, "x " * 24),
            (7, "no no no yes " * 25_000 + "end"), (None, "y " * 30)]
    got = {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.find_runs(docs(spark, rows)).collect()}
    assert got == {(1, (), ""), (2, (), ""), (3, (), ""), (4, (), "a b c d"), (5, (), " ".join("x" * 23)), (6, ((0, 24, 1),), "x"),
                   (7, ((0, 100_000, 4),), "no no no yes end"), (None, ((0, 30, 1),), "y")}
    assert periodic_runs.find_runs(docs(spark, [])).count() == 0


def test_run_report_takes_the_run_with_most_periods(spark):
    # Two runs with 8 periods each, and a longer one with fewer.
    text = " ".join(["a b c"] * 8 + ["-"] + ["d e f"] * 8 + ["-"] + ["g h i j k l m n o p"] * 3)
    row = jobs.periodic_runs_report(docs(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 0, 24, 3, 8000) and row[1][1:6] == (0, None, None, None, None)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,24,3\n25,24,3\n50,30,10\n").hexdigest()
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_transform_scales_distances():
    rows = np.random.default_rng(1).integers(-1000, 1000, (50, 64))
    coded = centroids.walsh_hadamard(rows)
    assert (np.square(coded[0] - coded[1:]).sum(1) == 64 * np.square(rows[0] - rows[1:]).sum(1)).all()
    assert (coded[:, 0] == rows.sum(1)).all()


def clusters_by_hand(vectors):
    """Plain clustering with all distances, in the order of the rows."""
    whole = np.array([[math.floor(64 * x) for x in v] for _, v in vectors])
    order = sorted(range(len(vectors)), key=lambda k: hashlib.sha256(f"1:{vectors[k][0]}".encode()).hexdigest())
    places = whole[order[:16]].copy()
    for last in (False, False, False, True):
        far = np.square(whole[:, None] - places).sum(2)
        cluster = far.argmin(1)
        for k in set(cluster) if not last else ():
            places[k] = whole[cluster == k].sum(0) // (cluster == k).sum()
    near = far.min(1)
    return sorted((i, int(k), int(d), int(near[cluster == k].sum()), int(near.sum()), places[k].tolist())
                  for (i, _), k, d in zip(vectors, cluster, near))


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    # A coarse grid brings ties; a third of the vectors are copies of one.
    good = [(i, (rng.integers(-2, 3, 64) / 64 if i % 3 else np.full(64, 0.5)).tolist()) for i in range(300)]
    bad = [None, [1.0] * 63, [None] + [1.0] * 63, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63, []]
    table = spark.createDataFrame([(i, v, "x", "y", "z") for i, v in good + [(1000 + i, v) for i, v in enumerate(bad)]], VECTORS)
    assert sorted(map(tuple, centroids.cluster_vectors(table).collect())) == clusters_by_hand(good)


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.0] * 64), (1, [0.0] * 64), (None, [1.0] * 64)]
    table = spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], VECTORS)
    got = centroids.cluster_vectors(table).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert centroids.cluster_vectors(table.limit(0)).count() == 0


def test_a_long_text_is_coded_alone():
    sizes = [3 << 20, 10, 10]
    slices = [*piece_bpe.text_slices(pa.array(["x" * n for n in sizes]))]
    assert slices == [slice(0, 1), slice(1, 3)]
