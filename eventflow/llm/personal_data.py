"""Find and mask personal data: exact patterns, and what a skip-chain random field adds to them.

The patterns of :mod:`eventflow.llm.pii_rules` are certain.  Other tokens with a
digit or ``@`` are labelled by a random field that has learned from the
certain ones, and from values assigned to names such as ``token`` or
``password``, how such tokens look; repeats of a token share their label across
the whole text.  So a secret is also found where its name does not stand beside it.

Null and empty texts hold nothing; repeated rows give equal results.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.pii_rules import KINDS, passes_luhn, rule_spans
from eventflow.llm.skip_chain import Field, Graph, fit, marginals
from eventflow.llm.tokens import Texts, edit_texts, map_texts
from eventflow.sources.tables import read_table

ALL_KINDS = [*KINDS, "secret"]
# The field is fitted on about so many documents, drawn by a hash of their id.
MAX_LEARNED_DOCUMENTS = 20_000
MIN_PROBABILITY = 0.9

_CLUE = re.compile(r"[0-9@]")
# Values in compact JSON, CSV and URLs have no spaces between them.
_BREAKS = " \t\n\v\f\r\"'`,;=&{}"
_REST = re.compile(f"[^{_BREAKS}]*")
_EDGE = re.compile(r"[^\w+@]*")
_SECRET_NAME = re.compile(r"(?:token|secret|passw(?:or)?d|api[_-]?key|credential)s?[\"']?\s*[=:]\s*[\"']?$", re.IGNORECASE)
_SWITCH = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]")


def clue_tokens(text: str) -> list[tuple[int, int]]:
    """Spans of the words and values that hold a digit or @, without punctuation around them."""
    spans, over = [], 0
    clue = _CLUE.search(text)
    while clue:
        start = clue.start()
        while start > over and text[start - 1] not in _BREAKS:
            start -= 1
        over = _REST.match(text, clue.start()).end()
        word = text[start:over]
        a, b = _EDGE.match(word).end(), len(word)
        while b > a and not word[b - 1].isalnum():
            b -= 1
        spans.append((start + a, start + b))
        clue = _CLUE.search(text, over)
    return [(a, b) for a, b in spans if a < b]


def _looks(text: str, a: int, b: int) -> list[float]:
    """Features of one token: its characters, and what stands before it."""
    word = text[a:min(b, a + 200)]
    digits = sum(c.isdigit() for c in word)
    letters = sum(c.isalpha() for c in word)
    before = text[max(0, a - 24):a]
    plain = digits == len(word) and 12 <= digits <= 19 and word.isascii()
    return [
        1, "@" in word, digits <= 2, 3 <= digits <= 4, 5 <= digits <= 11, 12 <= digits <= 19, digits > 19,
        letters == 0, letters > 15, len(_SWITCH.findall(word)) >= 4, word.count(".") == 3, 0 < word.count(".") < 3,
        "-" in word, before.endswith("("), word.startswith("+"), before.rstrip(" \"'").endswith(("=", ":")),
        bool(_SECRET_NAME.search(before)), plain and passes_luhn(word)]


def text_graph(text: str) -> tuple[list, list, list, list, list, list]:
    """Tokens of one text with features, certain labels (0: not known) and edges, and the certain spans."""
    rules, tokens = rule_spans(text), clue_tokens(text)
    looks, labels, chain, skip, last, at = [], [], [], [], {}, 0
    for i, (a, b) in enumerate(tokens):
        while at < len(rules) and rules[at][2] <= a:
            at += 1
        over = next((r for r in rules[at:at + 4] if r[0] < b and r[2] > a), None)
        looks.append(_looks(text, a, b))
        labels.append(over[1] + 1 if over else 0)
        if i and a - tokens[i - 1][1] <= 3:
            chain.append((i - 1, i))
        key = text[a:b].lower()
        if key in last:
            skip.append((last[key], i))
        last[key] = i
    return rules, tokens, looks, labels, chain, skip


def _has_clue(texts: Texts) -> np.ndarray:
    clue = ((texts.data >= 48) & (texts.data <= 57)) | (texts.data == 64)
    return np.diff(np.concatenate([[0], np.cumsum(clue)])[texts.offsets]) > 0


def _graph(looks: list, labels: list, chain: list, skip: list) -> Graph:
    pairs = lambda edges: np.array(edges, np.int64).reshape(-1, 2)
    known = np.array(labels, np.int64)
    return Graph(np.array(looks, float).reshape(len(labels), -1), pairs(chain), pairs(skip), np.where(known > 0, known, -1))


def all_spans(text: str, field: Field) -> tuple[list, list]:
    """The certain spans of a text, and all spans, both as sorted (start, kind number, end)."""
    rules, tokens, looks, labels, chain, skip = text_graph(text)
    if all(labels):
        return rules, rules
    chance = marginals(field, _graph(looks, labels, chain, skip))
    added = []
    for (a, b), known, p in zip(tokens, labels, chance):
        kind = int(p[1:].argmax())
        if not known and p[kind + 1] >= MIN_PROBABILITY:
            if added and added[-1][1] == kind and a - added[-1][2] <= 3 and kind == KINDS.index("phone"):
                a = added.pop()[0]
            added.append((a, kind, b))
    return rules, sorted(rules + added)


def fit_field(documents: DataFrame, max_documents: int = MAX_LEARNED_DOCUMENTS) -> Field:
    """Learn what tokens of each kind look like, from certain cases in a bounded sample of documents."""
    share = min(1.0, max_documents / max(1, documents.count()))
    drawn = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    secret = len(ALL_KINDS)

    def work(texts: Texts) -> dict:
        graphs = []
        for i, clue in enumerate(_has_clue(texts)):
            _, tokens, looks, labels, chain, skip = text_graph(texts.text(i)) if clue else [[]] * 6
            labels = [secret if not y and x[16] else y for x, y in zip(looks, labels)]
            for a, b in [*skip, *((b, a) for a, b in reversed(skip))]:  # repeats of a token are what it is
                labels[b] = labels[b] or labels[a]
            # Tokens beyond a few hundred of one text add nothing new.
            n = min(len(labels), 300)
            graphs.append((n, [float(v) for x in looks[:n] for v in x], labels[:n],
                           [v for e in chain if max(e) < n for v in e], [v for e in skip if max(e) < n for v in e]))
        return {name: pa.array(column, kind) for name, column, kind in zip(
            ("n", "looks", "labels", "chain", "skip"), zip(*graphs),
            (pa.int64(), pa.list_(pa.float64()), *[pa.list_(pa.int64())] * 3))}

    rows = map_texts(drawn, ["doc_id"], work, "n long, looks array<double>, labels array<long>, chain array<long>, "
                     "skip array<long>").where("n > 0").orderBy(F.xxhash64("doc_id")).collect()
    looks, labels, chain, skip = [], [], [], []
    for r in rows:
        chain += [v + len(labels) for v in r.chain]
        skip += [v + len(labels) for v in r.skip]
        looks += r.looks
        labels += r.labels
    width = len(_looks("0", 0, 1))
    pairs = lambda edges: np.array(edges, np.int64).reshape(-1, 2)
    truth = np.array(labels, np.int64)
    graph = Graph(np.array(looks, float).reshape(-1, width), pairs(chain), pairs(skip), truth)
    return fit(graph, truth, len(ALL_KINDS) + 1)


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """Per row the certain spans (``rules``) and all spans (``spans``), as ``kind:start:end`` in characters."""
    def work(texts: Texts) -> dict:
        made = [all_spans(texts.text(i), field) if clue else ([], []) for i, clue in enumerate(_has_clue(texts))]
        named = lambda spans: [f"{ALL_KINDS[k]}:{a}:{b}" for a, k, b in spans]
        kind = pa.list_(pa.string())
        return {"rules": pa.array([named(r) for r, _ in made], kind), "spans": pa.array([named(s) for _, s in made], kind)}

    return map_texts(documents, ["doc_id"], work, "rules array<string>, spans array<string>")


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span, or group of overlapping spans, replaced by the first one's kind."""
    parts, over = [], 0
    for a, kind, b in spans:
        if a >= over:
            parts += [text[over:a], f"<{ALL_KINDS[kind].upper()}>"]
        over = max(over, b)
    return "".join([*parts, text[over:]])


def mask_personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """The same rows with personal data replaced by ``<EMAIL>``, ``<PHONE>`` and so on."""
    field = field or fit_field(documents)

    def work(texts: Texts) -> list[str]:
        made = []
        for i, clue in enumerate(_has_clue(texts)):
            text = texts.text(i)
            made.append(masked(text, all_spans(text, field)[1]) if clue else text)
        return made

    return edit_texts(documents, work)


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds, a digest of them, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    found = find_personal_data(documents, fit_field(documents))
    count = lambda kind: F.size(F.filter("rules", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.concat_ws(",", "rules"), 256).alias("base_sha256"),
                        F.concat_ws(",", "spans").alias("spans"))
