"""Toxicity scores on made-up insults, and the string kernel against its definition."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import string_kernel, toxicity


def test_kernel_equals_its_definition():
    words = [b"idiot", b"i-d-iot", b"a", b"", b"tidioti", "dürr".encode()]
    codes = np.zeros(256, np.int32)
    codes[np.frombuffer(b"adiotr\xc3\xbc", np.uint8)] = np.arange(8) + 3

    def features(word: bytes) -> dict:
        marked, found, size = [1, *codes[list(word)], 2], {}, 0.0
        for i, j, k in itertools.combinations(range(len(marked)), 3):
            if k - i < string_kernel.SPAN:
                weight = string_kernel.DECAY ** (k - i - 2)
                size += weight**2
                if marked[i] and marked[j] and marked[k]:
                    key = (marked[i], marked[j], marked[k])
                    found[key] = found.get(key, 0) + weight
        return {key: value / max(size, 1) ** 0.5 for key, value in found.items()}

    sparse = [features(w) for w in words]
    want = [[sum(x[key] * y.get(key, 0) for key in x) for y in sparse] for x in sparse]
    strings = string_kernel.Strings.of(words)
    assert np.allclose(string_kernel.kernel(strings, strings, codes), want, atol=1e-5)


def test_machine_scores_as_its_kernel_expansion():
    words = [b"blorg", b"blorgen", b"plain", b"words", b"other", b"blo-rg"]
    machine = string_kernel.train(dict.fromkeys(words[:2], 1), dict.fromkeys(words[2:5], 1), words[:5])
    score = machine.score(string_kernel.Strings.of(words))
    assert (score[[0, 1, 5]] > 0).all() and (score[2:5] < 0).all()
    assert string_kernel.train({}, {}, []).score(string_kernel.Strings.of(words)).tolist() == [0] * 6


def _documents() -> list[tuple]:
    """Made-up prose; every fifth text holds one of three made-up insults with a random ending."""
    draw = random.Random(11)
    syllables = ["ta", "re", "mi", "no", "sel", "ku", "dan", "ve"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(60)]
        if i % 5 == 0:
            words[draw.randrange(60)] = draw.choice(["blorgax", "zwiffo", "quorble"]) + draw.choice(["", *syllables])
        rows.append((i, " ".join(words[:30]) + ".\n" + " ".join(words[30:]), int(i % 5 == 0)))
    return rows


def test_learned_insults_are_found_also_when_disguised(spark):
    docs = _documents()
    disguised = ["You blorgax there", "you B-l-o-r-g-a-x there", "you b l o r g a x there", "you blorxgax, there", "you zwi*ffo"]
    odd = [(2000 + i, t, None) for i, t in enumerate(disguised)]
    odd += [(3000, None, None), (3001, "", 1), (3002, " .\n ", None), (3003, "ta re mi " * 100_000, None), (None, "ta re", None), (7, docs[7][1], 0)]
    table = spark.createDataFrame([r[:2] for r in docs + odd], "doc_id bigint, text string").withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in docs], "doc_id bigint, toxic int")
    got = [(r.doc_id, r.score) for r in toxicity.score_toxicity(table, labels, F.col("doc_id") % 3 != 1).collect()]
    assert len(got) == len(docs) + len(odd)
    score = dict(got)
    held_out = [r for r in docs if r[0] % 3 == 1]
    assert np.mean([(score[r[0]] >= 0.3) == r[2] for r in held_out]) > 0.98
    assert all(score[2000 + i] >= 0.3 for i in range(len(disguised)))
    assert all(score[i] < 0.3 for i in (3000, 3001, 3002, 3003, None))


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_without_labels_of_both_kinds(spark, labels):
    docs = spark.createDataFrame([(1, "one two"), (2, "three"), (3, None)], "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    scores = [r.score for r in toxicity.score_toxicity(docs, known, F.lit(True)).collect()]
    assert len(scores) == 3 and all(0 <= s <= 0.5 for s in scores)
    assert toxicity.score_toxicity(docs.limit(0), known, F.lit(True)).count() == 0
