"""Corpus operators against brute force, round trips and held-out labels, on rows built here (all texts are made up)."""

from __future__ import annotations

import hashlib
import random
import re
import time
from itertools import combinations

import pyarrow as pa
import numpy as np
import pytest

from merchlens.llm import (
    archives, decontamination, host_rules, html_text, jaccard_join, piece_lattice, quality_model, substring_dedup, token_counts, token_files,
)
from merchlens.llm.html_nodes import FEATURES, block_texts, node_features, parse
from merchlens.llm.encoders import TokenizerFile, encoder, tokenizer_path
from merchlens.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def _texts() -> list[str | None]:
    """Odd and repeated texts: null, empty, blank, one word, copies, near copies, a shared passage, one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé,", k=draw.randint(1, 7))) for _ in range(400)]
    some = lambda n: draw.choices(words, k=n)
    base, passage = some(120), some(45)
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (3, 50, 110)]
    shared = [" ".join([*some(30), *passage, *some(30)]) for _ in range(4)]
    repeats = " ".join(some(25) * 3)
    return [None, "", " \n\t", "one", "two words", *[" ".join(base)] * 3, *near, *shared, repeats, "a\n\na\nb  a\r\n", " ".join(some(20_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, None if i % 5 == 0 else f"host{i % 2}", "kept") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i * 3: text or "" for i, text in enumerate(_texts())}


def test_similar_documents_equals_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} if len(words) >= 3 else {tuple(words)} - {()}
    low = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), low[i]) for i in sets}


def test_copies_do_not_make_their_shingles_common(spark):
    draw = random.Random(8)
    some = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    copied, passage = some(200), some(20)
    near = [" ".join([*copied[:k], "changed", *copied[k + 1 :]]) for k in range(0, 200, 10)]
    sharing = [" ".join([*some(60), *passage, *some(60)]) for _ in range(30)]
    rows = spark.createDataFrame(list(enumerate([*near, *near[:5], *sharing, "", None])), "id long, text string")
    (shared,) = jaccard_join._sets(pa.array([" ".join(passage)]), 3)
    assert jaccard_join._common_shingles(rows, 3).tolist() == shared.tolist()


def test_groups_larger_than_a_block_keep_every_link(spark, monkeypatch):
    """One large group of near copies, a smaller one that resembles it, and a chain whose ends are far apart."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]

    def copy(words, changes):
        words = list(words)
        for at in rng.integers(0, len(words), changes):
            words[at] = f"x{rng.integers(10**6)}"
        return words

    other = base[:100] + [f"z{i}" for i in range(20)]
    texts = [copy(base, 1) for _ in range(60)] + [copy(other, 1) for _ in range(15)]
    texts += [[f"c{j}" for j in range(3 * i, 3 * i + 120)] for i in range(30)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1000)
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()} == whole

    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in texts]
    lowest = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and lowest[i] != lowest[j]:
                low, high = sorted((lowest[i], lowest[j]))
                lowest = [low if x == high else x for x in lowest]
    assert whole == dict(enumerate(lowest))


def test_repeated_windows_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i])
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        want[i] = [w for w, lost in zip(words, gone) if not lost]
    rows = substring_dedup.remove_repeated_windows(docs).collect()
    assert {r.doc.doc_id: WORD.findall(r.doc.text or "") for r in rows} == want
    assert all(r.doc.n_words == "kept" for r in rows)  # a clashing column name stays the caller's


def test_chunks_are_bounded_over_many_small_partitions(spark):
    rows = spark.range(400).selectExpr("id", "repeat('x', 100) AS text")
    starts, total = substring_dedup._chunk_starts(rows, chunk_bytes=4000)
    sizes = [100 * (b - a) for a, b in zip([0, *starts], [*starts, 400])]
    assert total == 40_000 and max(sizes) <= 6000 and len(sizes) >= 7


def test_host_rules(docs, texts):
    rows = {r.doc.doc_id: r for r in host_rules.judge_documents(docs.withColumnRenamed("n_words", "other")).collect()}
    for i, text in texts.items():
        words = WORD.findall(text)
        spans = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        inside = {j for k, span in enumerate(spans) if spans.count(span) > 1 for j in range(k, k + 5)} if len(words) < 1000 else None
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        if inside is not None:
            assert rows[i].n_repeat_words == len(inside)
            assert rows[i].base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_token_counts_use_the_cache(spark, docs, texts):
    file = TokenizerFile.read(tokenizer_path("byte_bpe_50k.json"))
    cache = new_work_dir(spark, "cache")
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(file.data.decode())
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    for _ in range(2):
        assert {r.doc.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, file, cache).collect()} == want
    # The second run had nothing to encode.
    assert spark.read.parquet(f"{cache}/version={file.version}").count() == len(set(texts.values()))


def test_encoder_equals_the_library_on_odd_text():
    """White space outside ASCII, special-token strings, combining marks and contractions."""
    from tokenizers import Tokenizer

    draw = random.Random(3)
    parts = [*"abXY  '\n\t\r.,!-_01é", chr(0xA0), chr(0x2003), chr(0x301), chr(0x338), "<|endoftext|>", "'ll", "<", chr(0x1F600)]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = TokenizerFile.read(tokenizer_path(name))
        ids, bounds = encoder(file).encode(pa.array(texts))
        found = Tokenizer.from_str(file.data.decode()).encode_batch(texts, add_special_tokens=False)
        assert [x.ids for x in found] == [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def test_token_files_round_trip(spark, docs, texts):
    file, path = TokenizerFile.read(tokenizer_path("word_bpe_49k.json")), new_work_dir(spark, "ids")
    token_files.write_token_files(docs, file, path, end_id=1)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    ids, bounds = encoder(file).encode(pa.array([texts[r.doc_id] for r in rows]))
    assert [r.ids for r in rows] == [[*ids[a:b].tolist(), 1] for a, b in zip(bounds, bounds[1:])]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]


def test_sentencepiece_ids_and_round_trip(docs, texts):
    import sentencepiece

    file = TokenizerFile.read(tokenizer_path("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=file.data)
    table = piece_lattice.PieceTable.read(file)
    rows = piece_lattice.decode_ids(piece_lattice.encode_texts(docs, table), table).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t) for i, t in texts.items()}
    assert {r.doc_id: r.decoded for r in rows} == texts


def test_unit_table_keeps_to_its_limit(spark, monkeypatch):
    file = TokenizerFile.read(tokenizer_path("piece_bpe_32k.model"))
    table, library = piece_lattice.PieceTable.read(file), encoder(file)
    often = [" ".join(f"word{chr(97 + i)}" for i in range(20))] * 50 + ["the the the rare"]
    monkeypatch.setattr(piece_lattice, "TABLE_UNITS", 5)
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(often * 3)], "doc_id long, text string")
    assert piece_lattice._frequent_units(docs.select("text"), table).count() <= 5
    ids, bounds = library.encode(pa.array(often * 3))
    got = {r.doc_id: r.ids for r in piece_lattice.encode_texts(docs, table).collect()}
    assert got == {i: ids[a:b].tolist() for i, (a, b) in enumerate(zip(bounds, bounds[1:]))}


def test_unigram_lattice_takes_the_best_path(spark):
    pieces = {p: (i, s) for i, (p, s) in enumerate({"a": -3.0, "b": -3.0, "ab": -4.0, "ba": -2.5, "bab": -6.0, "c": -1.0}.items())}
    table = piece_lattice.PieceTable(pieces, [0] * 256, [], 3, -16.0, "unigram")
    units = ["abab", "babc", "bab", "aabbc"]
    tokens = piece_lattice.encode_units(spark.createDataFrame([(u,) for u in units], "unit string"), table).collect()
    got = {r.unit: [i for t in r.tokens for i in ([t] if t >= 0 else table.ids(chr(-t)))] for r in tokens}

    def best(unit):
        if not unit:
            return 0.0, []
        return max((s + best(unit[len(p) :])[0], [i, *best(unit[len(p) :])[1]]) for p, (i, s) in pieces.items() if unit.startswith(p))

    assert got == {u: best(u)[1] for u in units} == {u: table.fold(u) for u in units}


def test_passages_are_found_despite_edits(spark):
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdefghij klmno.", k=n))
    item = letters(300)
    edited = item[:100] + "x" + item[101:200] + item[202:]
    rows = [(1, letters(500) + item + letters(90)), (2, letters(50) + edited.upper()), (3, letters(900)), (4, None), (5, ""), (6, item[:60])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "tiny")], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_parts_of_a_passage_are_found_at_every_offset(spark):
    """60 letters of a long and of a short item, as they are and with three edits (random letters, made up here)."""
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choices("abcdefghijklmno", k=n))
    items = {1: letters(400), 2: letters(110)}
    parts = [(i, item[k : k + 60]) for i, item in items.items() for k in range(len(item) - 59)]
    parts += [(i, f"{part[:15]}x{part[16:30]}y{part[30:45]}{part[46:]}") for i, part in parts]
    docs = spark.createDataFrame([(k, letters(k % 7) + "zzzzzz" + part + "zzzzzz") for k, (_, part) in enumerate(parts)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, i) for k, (i, _) in enumerate(parts)]


def test_repetitive_text_is_searched_in_bounded_time(spark, monkeypatch):
    """A long run of one letter against an item with another such run, counted whole and in parts."""
    draw = random.Random(3)
    item = "".join(draw.choices("abcdefghijklmno", k=80)) + "0" * 1000
    index = decontamination.build_index([1], [item])
    began = time.process_time()
    for pairs in (1 << 20, 1 << 16):
        monkeypatch.setattr(decontamination, "PAIRS", pairs)
        text = np.frombuffer(("x" * 50 + "0" * 20_000 + "yz" * 40 + item[:75]).encode(), np.uint8)
        ((found, start, end, edits),) = decontamination._search(text, index)
        assert (found, edits) == (0, 0) and 45 <= start <= 50 and end >= 20_200
    assert time.process_time() - began < 20


def test_passages_without_an_id_are_found(spark):
    """Random letters, made up here; the other id is too large for a double."""
    draw = random.Random(6)
    one, two = ("".join(draw.choices("abcdefghijklmno", k=100)) for _ in range(2))
    docs = spark.createDataFrame([(1, one), (2, two), (3, "zz" * 50)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, one), (2**53 + 1, two)], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, None), (2, 2**53 + 1)}


def test_quality_model_on_held_out_rows(spark):
    draw = random.Random(2)
    kinds = ("vile nasty", "buy$$ now!!", "calm plain")
    rows = [(i, " ".join(draw.choices([*kinds[i % 3].split(), "the", "of", "and"], k=40)), i % 3) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    ratings = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400], "doc_id long, grade int")
    graded = {r.doc.doc_id: r.expected_grade for r in quality_model.grade(docs, quality_model.train(docs, ratings, 3)).collect()}
    assert sum(round(graded[i]) == grade for i, _, grade in rows if i >= 400) >= 190


def test_arc_versions_convert_to_warc(spark):
    """Two archives with a repeated and an empty payload; a payload may look like a record."""
    opening = lambda v, extra: f"filedesc://x 0.0.0.0 20200101000000 text/plain {extra}14\n{v} 0 Crawler\n\n\n\n".encode()
    one = opening(1, "") + b"http://a/ 1.2.3.4 20200102030405 text/html 5\nhello\n" + b"http://b/ 1.2.3.4 20200102030406 text/html 0\n\n"
    two = opening(2, "200 - - 0 x ") + b"http://c/ 1.2.3.4 20210102030405 text/html 200 - - 9 x 5\nhello\n"
    two += b"http://d/ 1.2.3.4 20210102030406 text/html 200 - - 9 x 14\nWARC/1.1\r\n\r\nab\n"
    files = spark.createDataFrame([("1.arc", bytearray(one)), ("2.arc", bytearray(two)), ("3.arc", None)], "path string, content binary")
    rows = {r.url: r for r in archives.convert(files, new_work_dir(spark, "warc"), archives.F.col("date")).collect()}
    assert {u: r.type for u, r in rows.items()} == {"http://a/": "response", "http://b/": "response", "http://c/": "revisit", "http://d/": "response"}
    assert rows["http://c/"].refers_to == rows["http://a/"].id and rows["http://a/"].date == "2020-01-02T03:04:05Z"
    assert bytes(rows["http://d/"].payload) == b"WARC/1.1\r\n\r\nab" and bytes(rows["http://b/"].payload) == b""


def test_page_text_leaves_furniture_out(spark):
    story = "".join(f"<p>Sentence {i} of a story, with some   words &amp; a mark.<br></p>" for i in range(6))
    page = f"<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=/x>News</a></li></ul></nav><article><h1>Title</h1>{story}</article><footer>Copyright us</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "no markup")] + [(i, page) for i in range(5, 30)], "page_id long, html string")
    rows = {r.page.page_id: r.text for r in html_text.extract_text(pages, html_text.train(pages)).collect()}
    assert rows[1] == "\n".join(["Title", *[f"Sentence {i} of a story, with some words & a mark." for i in range(6)]])
    assert (rows[2], rows[3], rows[4]) == ("", "", "no markup")


def test_text_directly_in_the_body_is_judged(spark):
    """The trees learn from articles of random letters, made up here."""
    story = "The river rose for three days, and nobody in the village slept. " * 4
    menu = "<div class=menu><a href=/>Home</a> <a href=/x>News</a></div>"
    draw = random.Random(8)
    paragraph = lambda: "<p>" + " ".join("".join(draw.choices("abcdefg ", k=draw.randint(10, 90))) + "." for _ in range(draw.randint(1, 9))) + "</p>"
    article = lambda: "<article><h1>Title</h1>" + "".join(paragraph() for _ in range(draw.randint(1, 9))) + "</article>"
    pages = {
        1: f"<body>{menu}{story}<br>{story}<div class=footer>Copyright us</div></body>",
        2: f"<body>{menu}<p>{story}<table><tr><td>One</td></tr></table>{story}</body>",
        3: f"{story}<br><b>End</b>",
    }
    rows = [*pages.items(), *[(i, f"<body>{menu}{article()}</body>") for i in range(10, 210)]]
    table = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page.page_id: r.text for r in html_text.extract_text(table, html_text.train(table)).where("page.page_id < 10").collect()}
    text = story.strip()
    assert got == {1: f"{text} {text}", 2: f"{text}\nOne\n{text}", 3: f"{text} End"}


def test_only_skipped_elements_lose_their_text():
    kept = {
        "<p>a <svg width='1' title='>'/> b</p><svg><text>no</text></svg><p>c": "a b\nc",
        "<p>a<svg/>b</p><p>c": "ab\nc",
        "<title-bar>a</title-bar><p>b</p><select-box>c</select-box><title>no</title>": "a\nb\nc",
        "<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> <math/>holds</p>": "so x=2 holds",
        "<p><object data=a.swf>instead</object></p>": "instead",
        "<p>a</p><script>if (1 > 0) '<p>no</p>'</script ><style>no</style foo><p>b</p><svg\n>no</svg>": "a\nb",
    }
    for html, text in kept.items():
        nodes, runs = parse(html)
        assert block_texts(runs, [True] * len(nodes)) == text


def test_tags_end_where_html_says():
    kept = {
        "<p title=it's>First part. Don't stop</p><p>next</p>": "First part. Don't stop\nnext",
        """<p class="a" ">One</p><p 'b' c='>' d = ">">two</p>""": "One\ntwo",
        '<p>a<br title="never closed>b</p><p>c</p>': "a b\nc",
        "<p>1 < 2 <b>and</b> more</p>3 <4 <a href=x": "1 < 2 and more\n3 <4",
        "<p>Buy <button type=button>No</button>now": "Buy now",
    }
    for html, text in kept.items():
        nodes, runs = parse(html)
        assert block_texts(runs, [True] * len(nodes)) == text


@pytest.mark.parametrize("part", ['<a b="c" ', "<a b='", "<a b=\"'", "<p ", "<b = ", "<!-- ", "</"])
def test_unclosed_tags_take_linear_time(part):
    html = "<p>text" + part * (1_000_000 // len(part))
    began = time.process_time()
    parse(html)
    parse(html + ">")
    assert time.process_time() - began < 10


def test_adverts_within_a_paragraph_are_judged():
    nodes, runs = parse("<p>One <span class='ad box'>buy <span>this</span></span>two <a id=promo-1>or that</a><i>three</i></p><p>four</p>")
    assert [node.tag for node in nodes] == ["html", "p", "span", "a", "p"]
    assert block_texts(runs, [True] * 5) == "One buy thistwo or thatthree\nfour"
    assert block_texts(runs, [True, True, False, False, True]) == "One two three\nfour"


def test_sibling_features_count_all_siblings():
    nodes, _ = parse("<div>" + "<h2>a</h2>" * 60 + "<p>b</p>" * 140 + "</div>")
    rows = [dict(zip(FEATURES, row)) for row in node_features(nodes)]
    assert [(r["siblings"], r["alike"]) for r in (rows[1], rows[-1])] == [(200, 0.3), (200, 0.7)]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    file = TokenizerFile.read(tokenizer_path("word_bpe_49k.json"))
    assert jaccard_join.similar_documents(none).count() == 0
    assert substring_dedup.remove_repeated_windows(none).count() == 0
    assert host_rules.judge_documents(none.drop("n_words")).count() == 0
    token_files.write_token_files(none, file, path := new_work_dir(spark, "none"))
    assert token_files.read_token_files(spark, path).count() == 0
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).selectExpr("sha2('', 256) s").first().s
