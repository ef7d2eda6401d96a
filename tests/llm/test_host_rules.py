"""Host verdicts against a plain version (all texts are made up)."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean, pvariance

import pytest

from merchlens.llm import host_rules

GOOD = " ".join(f"word{i}" for i in range(30))
BAD = {"short": "too few words", "repeats": "one two three four five " * 6, "symbols": GOOD + " ###$$$", "lines": "\n".join([GOOD, *["a b"] * 9])}


def _rows():
    """A hot good host, hosts bad by one rule each, a lone failure on a small host, texts without a host and without words."""
    rows = [("hot", GOOD if i % 10 else BAD["short"]) for i in range(200)]
    for rule, text in BAD.items():
        rows += [(f"bad {rule}", text)] * 40 + [(f"bad {rule}", GOOD)] * 4
    rows += [("small", BAD["symbols"]), (None, GOOD), (None, BAD["lines"]), (None, None), ("hot", None), ("", GOOD), ("hot", "")]
    return [(i, host, text) for i, (host, text) in enumerate(rows)]


def _fails(text):
    """Verdict of each rule, measured the plain way."""
    words = (text or "").split()
    spans = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    inside = {j for k, span in enumerate(spans) if spans.count(span) > 1 for j in range(k, k + 5)}
    lines = [x for x in (text or "").split("\n") if x.split()]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    repeated = len(lines) - len(set(lines))
    n = len(words)
    return symbols, repeated, {"short": n < 10, "repeats": 100 * len(inside) > 20 * n, "symbols": 10 * symbols > n, "lines": 10 * repeated > n}


@pytest.mark.parametrize("sent_bytes", [64 << 20, 0])
def test_verdicts_equal_plain_rules(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(host_rules, "SENT_BYTES", sent_bytes)
    rows = _rows()
    hosts = defaultdict(list)
    for _, host, text in rows:
        if host is not None:
            hosts[host].append(_fails(text)[2])
    rejected = set()
    for rule in BAD:
        counts = {h: (sum(f[rule] for f in fails), len(fails)) for h, fails in hosts.items()}
        mean = sum(k for k, _ in counts.values()) / sum(n for _, n in counts.values())
        spread = pvariance([k / n for k, n in counts.values()], fmean(k / n for k, n in counts.values()))
        strength = min(max(mean * (1 - mean) / spread - 1, 1), 1000)
        rejected |= {h for h, (k, n) in counts.items() if (k + mean * strength) / (n + strength) > 0.5}
    assert {f"bad {rule}" for rule in BAD} <= rejected and "hot" not in rejected

    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    got = {r.doc.doc_id: (r.n_symbols, r.n_dup_lines, r.base_failed, r.kept) for r in host_rules.judge_documents(docs).collect()}
    want = {}
    for i, host, text in rows:
        symbols, repeated, fails = _fails(text)
        base = fails["short"] or fails["repeats"]
        want[i] = symbols, repeated, base, not base and host not in rejected
    assert got == want
