"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from eventflow.llm import (
    components, decontamination, fixity, gam, language_model, main_text, mixing, near_duplicates, personal_data, pii_rules,
    quality_classifier, quality_rules, repeated_passages)
from eventflow.llm.fm_index import FmIndex

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile("[^\x20\x09-\x0D]+")


def fold(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _texts() -> list[str | None]:
    """Made-up documents: odd ones, exact and near copies, shared passages and a long text."""
    draw = random.Random(5)
    words = ["the", "of", "and", "naïve", "Ärger", "東京", "a", *("".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(400))]
    prose = lambda n: " ".join(draw.choices(words, k=n)) + "."
    passage, base = prose(60), prose(200)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", "One two", "x" * 5000, "a " * 300, prose(3000)]
    texts += [prose(80) + "\n" + prose(40) for _ in range(12)]
    texts += [prose(50) + " " + passage + "\n" + prose(30) for _ in range(4)]
    for i in range(8):
        copy = base.split(" ")
        copy[20 * i + 3] = f"changed{i}"
        texts += [" ".join(copy)] * (1 + i % 2)
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_quality_statistics(documents, empty):
    got = by_id(quality_rules.judge(documents))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        count, repeated = collections.Counter(windows), set()
        for j, w in enumerate(windows):
            if count[w] > 1:
                repeated.update(range(j, j + 5))
        assert got[i][:2] == (len(words), sum(map(len, words)))
        assert got[i][4:6] == (len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.judge(empty).count() == 0


def test_cleaning_takes_out_lines_and_poor_texts(spark):
    prose = "Plain words of a line that tells something, and ends.\n" * 1 + "It goes on with other words for a while."
    rows = [(1, prose, "en", "s", 1), (2, prose + "\nHome | News | Shop | Contact | Login", "en", "s", 1),
            (3, "LOUD WORDS IN A LINE THAT SHOUTS ALL THE TIME!!", "en", "s", 1), (4, None, "en", "s", None)]
    got = {r.doc_id: r for r in quality_rules.clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {1, 2} and got[2].text == prose and got[2].n_chars == len(prose)


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates(documents, empty, words, percent):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = WORD.findall(fold(text or ""))
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                common = len(sets[i] & sets[j])
                if common and 100 * common >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = by_id(near_duplicates.near_duplicate_groups(documents, words, percent))
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(documents, words, percent).columns == documents.columns


@pytest.mark.parametrize("n,words,percent", [(8, 3, 85), (8, 5, 80)])
def test_short_texts_with_one_word_more_are_linked(spark, n, words, percent):
    rows = [(2 * i + more, " ".join(f"w{i}x{j}" for j in range(n + more)), "en", "s", 1) for i in range(20) for more in (0, 1)]
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words, percent))
    assert all(got[i][1] == i - i % 2 for i in got)


def test_pairs_at_the_threshold_are_linked(spark):
    # Sets of 8 and 10 shingles, of which 8 are shared.
    rows = [(2 * i + more, " ".join(f"w{i}x{j}" for j in range(12 + 2 * more)), "en", "s", 1) for i in range(4000) for more in (0, 1)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert groups.where("component_id != doc_id - doc_id % 2").count() == 0


def test_repeated_passages(documents, empty):
    words = [WORD.findall(t or "") for t in TEXTS]
    count = collections.Counter(tuple(w[j:j + 35]) for w in words for j in range(len(w) - 34))
    got = by_id(repeated_passages.remove_repeated_passages(documents))
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_repeated_passages_in_rows_with_shared_or_missing_ids(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [(None, "a b " + passage), (1, passage + " c"), (2, "short"), (2, "d " * 3 + passage + " e f"), (2, None),
            (None, "only " + " ".join(f"x{i}" for i in range(60))), (3, " ".join(f"y{i}" for i in range(40)))] + [(3, "z " + passage)] * 3
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == sorted(
        [(0, 52, 50), (1, 51, 50), (2, 1, 0), (2, 55, 50), (2, 0, 0), (0, 61, 0), (3, 40, 0), *[(3, 51, 51)] * 3])


@pytest.mark.parametrize("block_chars", [10**6, 200])
def test_contamination(spark, documents, empty, block_chars):
    plain = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("a", " ".join(TEXTS[10].split()[5:30])), ("b", "One-TWO"), ("c", None), ("d", "!!"), (None, TEXTS[12][:200]), ("a", "zzz")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    for name, text in items:
        w = plain.findall(fold(text or ""))
        for j in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[j:j + 10])].add(name)
    got = by_id(decontamination.find_contamination(documents, benchmark, block_chars=block_chars))
    for i, text in enumerate(TEXTS):
        w, hit, found = plain.findall(fold(text or "")), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if tuple(w[j:j + size]) in windows:
                    hit.update(range(j, j + size))
                    found |= windows[tuple(w[j:j + size])]
        assert got[i] == (len(w), len(hit), sorted(found - {None}))
    cleaned = decontamination.remove_contamination(documents, benchmark, block_chars=block_chars)
    assert cleaned.columns == documents.columns
    assert all(r.n_hit == 0 for r in decontamination.find_contamination(cleaned, benchmark).where("doc_id = 10").collect())
    assert decontamination.find_contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_contamination(empty, benchmark).count() == 0


def test_fm_index_locates_every_occurrence():
    text = np.random.default_rng(3).integers(0, 4, 400)
    phrases = np.array([[1, 2, 3], [0, 2, 2], [0, 0, 1]])
    phrase, place = FmIndex(text).search(phrases, np.array([3, 2, 1]))
    for p, size in enumerate((3, 2, 1)):
        want = [i for i in range(len(text) - size + 1) if (text[i:i + size] == phrases[p][3 - size:]).all()]
        assert sorted(place[phrase == p]) == want


def test_mixture_gives_sources_their_share(spark, empty):
    rows = [(i, "word " * 20, "en", "big" if i < 9000 else "small" if i < 9990 else None, 100) for i in range(10_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "Copy")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(got["big"] - 2500) < 250 and abs(got["small"] - 2500) < 250 and abs(got[None] - 5000) < 350
    assert mixed.columns == ["doc_id", "text", "source", "n_chars", "copy"]
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix_sources(docs, weights).collect()), key=str)
    assert mixing.mix_sources(empty).count() == 0


def test_personal_data(spark, documents, empty):
    # Made-up addresses, numbers and secrets.
    text = ("Write to jo.doe@mail.example.org or @nobody, call +1 (555) 010-9999; host 10.0.0.255 not 10.0.0.256, "
            "card 4111 1111 1111 1111 but not 4111 1111 1111 1112.")
    kinds = [(pii_rules.KINDS[k], text[a:b]) for a, k, b in pii_rules.rule_spans(text)]
    assert kinds == [("email", "jo.doe@mail.example.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111")]
    secrets = [f"{i:08x}ab{i * 7919:08x}cd{i * 104729:010x}e" for i in range(60)]
    rows = [(i, f"Set token = \"{s}\" here. In version {i}.2 of 19{i:02d} the value {s} is used by a{i}@example.org.", "en", "s", 1)
            for i, s in enumerate(secrets)]
    docs = spark.createDataFrame(rows, SCHEMA)
    masked = [r.text for r in personal_data.mask_personal_data(docs).collect()]
    assert sum(s in m for s, m in zip(secrets, masked)) == 0  # also where no name stands beside it
    assert all("version" in m and "<EMAIL>" in m for m in masked)
    field = personal_data.fit_field(empty)
    assert personal_data.find_personal_data(documents, field).count() == len(TEXTS)
    assert personal_data.mask_personal_data(empty).count() == 0


def test_secrets_in_records_without_spaces(spark):
    # Made-up addresses and secrets.
    secrets = [f"{i:08x}ab{i * 7919:08x}cd{i * 104729:010x}e" for i in range(60)]
    forms = ('{{"email":"a{0}@b.org","token":"{1}","n":{0}}}', "https://b.org/p?mail=a{0}@b.org&token={1}&page={0}", "token={1}\na{0}@b.org,{1},{0}")
    rows = [(i, forms[i % 3].format(i, s), "en", "s", 1) for i, s in enumerate(secrets)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not [m for i, m in masked.items() if secrets[i] in m]
    assert masked[0] == '{"email":"<EMAIL>","token":"<SECRET>","n":0}'


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-banner'>We use cookies on this site.</div>"
            "<article><header><h1>A &amp; B</h1></header><p>First <b>part</b>icle&nbsp;of text<p>Second<br>line<script>x='</p>'</script></p>"
            "<aside>More</aside><div class=comments><p>Nice text, thank you for this.</p></div></article><footer>&copy; me</footer>")
    assert main_text.main_text(page) == "A & B First particle of text Second line"
    plain = ("<div><a href=a>One</a> <a href=b>Two</a></div><h2>Title</h2><div>This is the text that a page has in the middle of it, "
             "and it goes on for some time.</div><div>Short end.</div>")
    assert main_text.main_text(plain).startswith("Title This is the text") and "One" not in main_text.main_text(plain)
    assert main_text.main_text("") == main_text.main_text("<p") == ""


def test_main_text_outside_a_small_article():
    body = "This is the text that the page has in the middle of it, and it goes on for some time with what it is about. " * 3
    page = f"<h1>Title</h1><div>{body}</div><div>Short end.</div><div>{body}</div><article><h3>Other story</h3><p>Read it now</p></article>"
    assert main_text.main_text(page) == f"Title {body}Short end. {body}".strip()
    code = "<pre>x = 1; y = 2; z = 3; print(x, y, z); f(x); g(y); h(z); k()</pre>"
    inside = main_text.main_text(f"<article><h1>Title</h1><p>{body}</p>{code}<p>End.</p></article><p>Share</p>")
    assert inside.startswith("Title This") and "k()" in inside and inside.endswith("End.")


def test_main_text_in_elements_with_telling_names():
    body = ("This is the text that the page has in the middle of it, and it goes on for some time with what it is about. " * 3).strip()
    side = "<div class=sidebar>These are the other things that you can read on this site if you have the time.</div>"
    for page in (f"<div class='with-sidebar'><div>{body}</div>{side}</div>", f"<article class='post category-social'><p>{body}</p></article>{side}",
                 f"<div id=social-page><article><p>{body}</p></article></div><div class=comments><p>{body} {body}</p></div>"):
        assert main_text.main_text(page) == body


def test_fixity_audit_finds_all_damage(spark):
    sound = [("a", i * 5000, f"record {i}".encode()) for i in range(400)] + [("b", 0, b"x"), (None, 0, None)]
    other = [r for r in sound if r[1] != 5000 * 7] + [("b", 9, b"new")]
    other = [(a, o, b"broken" if o == 5000 * 300 else r) for a, o, r in other]
    frames = [spark.createDataFrame(r, "archive string, offset bigint, record binary") for r in (sound, other)]
    assert sorted((r.archive, r.offset, r.fault) for r in fixity.audit(*frames).collect()) == [
        ("a", 35000, "missing"), ("a", 1500000, "changed"), ("b", 9, "extra")]
    assert fixity.audit(frames[0], frames[0]).count() == 0
    assert fixity.audit(frames[0].limit(0), frames[0].limit(0)).count() == 0


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = gam.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert gam.fit(x[:0], y[:0]).score(x).std() == 0


def test_quality_scores(spark, data_root, documents, empty):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality_classifier.document_quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) > 0.95 * len(rows)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    from pyspark.sql import functions as F
    assert {r.score for r in quality_classifier.score_quality(documents, none, F.lit(True)).collect()} == {0.5}


def test_likelihoods_beat_word_counts(spark, data_root, documents, empty):
    rows = [r for r in language_model.document_likelihoods(spark, f"{data_root}/sf0.01").collect() if r.held_out]
    assert sum(r.score for r in rows) > 0.95 * sum(r.base_score for r in rows)  # log10: nearer to 0 is better
    got = by_id(language_model.score_documents(documents, documents))
    assert [got[i][0] for i in range(5)] == [1, 1, 1, 2, 3]
    assert all(g[0] == g[1] and g[4] < 0 for g in got.values())
    assert all(r.n_known == 0 for r in language_model.score_documents(documents, empty).collect())


def test_counts_and_base_score_of_rows_with_shared_or_missing_ids(spark, monkeypatch):
    """Against a plain count; most words are rarer than those whose counts every task holds."""
    monkeypatch.setattr(language_model, "COMMON_WORDS", 3)
    texts = ["the cat sat on the mat", "The dog sat", "the owl", None, "", "a cat\tand a DOG and an owl", "new words"]
    docs = spark.createDataFrame(list(zip([1, 1, None, None, 4, 5, 6], texts)), "doc_id bigint, text string")
    tokens = lambda text: [*WORD.findall(fold(text or "")), None]
    count = collections.Counter(token for text in texts[:6] for token in tokens(text))
    total, size = sum(count.values()), len(count) + 1
    want = [(len(tokens(text)), sum(t in count for t in tokens(text)), total,
             round(sum(math.log10((count[t] + 0.5) / (total + 0.5 * size)) for t in tokens(text)), 6)) for text in texts]
    rows = language_model.score_documents(docs, docs.where("doc_id is null or doc_id < 6")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == sorted(want)
    assert all(r.score < 0 for r in rows)


def test_network_learns_from_all_texts(spark):
    from pyspark.sql import functions as F
    docs = spark.range(0, 1700, 1, 8).select(F.col("id").alias("doc_id"), F.expr("repeat('one two ', 500)").alias("text"))
    words = language_model.vocabulary(language_model.count_words(docs))
    assert words.total == 1700 * 1001
    assert language_model.fit_network(docs, words)[1] == words.total


def test_texts_are_read_once_for_all_rounds(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return (text,)

    texts = ["one two three", None, "", "one two"]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 2).map(counted), "text string")
    count = spark.createDataFrame([(t,) for t in texts], "text string")
    words = language_model.vocabulary(language_model.count_words(count))
    assert language_model.fit_network(docs, words)[1] == words.total == 9
    assert read.value == len(texts)


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = by_id(components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")))
    assert got == {**{i: (0,) for i in range(41)}, 100: (100,), 101: (100,)}
