"""The source audit against a plain count, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from merchlens.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n long, value string"


def _rows():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcDEéßÉ", k=draw.randint(1, 3))) for _ in range(90)]
    rows = [(" ".join(draw.choices(words[i % 7 :], k=30)) + "-x1y, Z.", draw.choice(["en", "de"]), f"s{i % 5}") for i in range(160)]
    rows += [(None, "en", "s0"), ("", "en", "empty"), ("1 2 _", None, None), ("word", "fr", "alone"), ("word", "fr", None)]
    rows += [(" ".join(draw.choices(words, k=30_000)), "en", "long"), *rows[:9]]
    return [(i, *row, 1, "kept out") for i, row in enumerate(rows)]


def _brute_force(rows, min_docs, top):
    docs, used = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [term.translate(LOWER) for term in TERM.findall(text or "")]
        used[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= min_docs]
        sources = {source: used[at, source] for at, source in used if at == lang}

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 5) // (total + 5 * len(kept)) for term in kept}

        p, q = {source: shares(counts) for source, counts in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, counts in sources.items():
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            terms = [(q[t] - p[source][t], t.encode()) for t in kept if counts[t] and p[source][t] > q[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out |= {(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("digest_bits", [64, 5], ids=["unique digests", "digests shared by many terms"])
def test_equals_plain_count(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 20)
    rows = _rows()
    got = source_audit.audit(spark.createDataFrame(rows, SCHEMA).repartition(4), 30, 6, digest_bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(row) for row in got.collect()} == _brute_force(rows, 30, 6)


def test_empty_table(spark):
    assert source_audit.audit(spark.createDataFrame([], SCHEMA)).count() == 0
