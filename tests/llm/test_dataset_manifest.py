"""The dataset manifest against a plain version that builds the tree in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from eventflow.llm import dataset_manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, received string, hash int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(hashes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings before and after it on every level."""
    paths, owners = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        up, up_owners = [], []
        for at in range(0, len(hashes), 3):
            run = hashes[at:at + 3]
            for i in range(len(run)):
                for o in owners[at + i]:
                    paths[o].append((run[:i], run[i + 1:]))
            up.append(digest(*run))
            up_owners.append(sum(owners[at:at + 3], []))
        hashes, owners = up, up_owners
    return hashes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees.append((own, *climb([leaf(*r[:5]) for r in own])))
    root, top_paths = climb([t[1] for t in trees])
    found = []
    for (own, subroot, paths), above in zip(trees, top_paths):
        for r, path in zip(own, paths):
            path = path + above
            now = leaf(r[0], r[5], *r[2:5])
            for before, after in path:
                now = digest(*before, now, *after)
            found.append((r[0], leaf(*r[:5]), subroot, root, digest(*(h for b, a in path for h in b + a)), now, now == root))
    return sorted(found, key=str)


def rows(sizes: dict) -> list[tuple]:
    draw, made = random.Random(7), []
    for source, n in sizes.items():
        for _ in range(n):
            text = draw.choice([None, "", "é\nx", "plain", "東京 " * draw.randint(1, 9)])
            made.append((len(made) * 3, text, draw.choice(["en", None]), source, draw.choice([None, 5]),
                         text.replace("\n", "") if text else text, 1))
    return made


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4}, {None: 2, "": 1, "a": 3, "é": 1, "z": 10}, {"big": 2300, "b": 1, None: 30},
                                   {f"s{i}": 1 for i in range(11)}])
def test_manifest_equals_a_tree_in_memory(spark, sizes):
    docs = rows(sizes)
    draw = random.Random(1)
    shuffled = spark.createDataFrame(draw.sample(docs, len(docs)), SCHEMA)
    got = dataset_manifest.verified_documents(shuffled, "received")
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs)


def test_odd_rows(spark):
    docs = rows({"a": 5, None: 2})
    docs += [docs[0], (docs[1][0], "other", "en", "a", 5, "other", 1), (None, "no id", "en", "a", 5, "no id", 1), (None, None, None, None, None, None, None)]
    docs.append((99, "long " * 300_000, "en", "a", 5, None, 1))
    got = sorted(map(tuple, dataset_manifest.verified_documents(spark.createDataFrame(docs, SCHEMA), "received").collect()), key=str)
    assert got == expected(docs)
    assert dataset_manifest.verified_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert all(r.verified for r in dataset_manifest.verified_documents(spark.createDataFrame(docs, SCHEMA)).collect())
