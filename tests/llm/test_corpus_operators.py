"""Corpus operators on small tables, against brute force, round trips and planted cases.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import xxhash

from sensorframe.llm import (
    html_text,
    language_id,
    mixing,
    piece_dropout,
    piecewise_hash,
    quality_rules,
    simhash,
    suffix_dedup,
    toxicity,
    warc_derivatives,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n, letters="abcdefghijklmnopqrstuvwxyz"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def _docs(spark, texts, **columns):
    rows = [(i, t, None, columns.get("source", ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   ", "\n\n", "one", "é 🙂 ▁ \x00 x", "word " * 3000, "word " * 3000]


@pytest.mark.parametrize("often", [1000, 4])  # with 4, only the largest groups count as frequent
def test_simhash_components_equal_brute_force(spark, monkeypatch, often):
    monkeypatch.setattr(simhash, "OFTEN", often)
    rng = random.Random(1)
    base = _words(rng, 400)
    texts = [*ODD]
    for _ in range(60):  # a crowd of near copies, each with one other word
        copy = base.copy()
        copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 30)) for _ in range(20)]
    got = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}

    def expected(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    component[i] = min(component[i], component[j])
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == component


def test_golay_keys_meet_for_all_close_fingerprints():
    import numpy as np

    rng, code = random.Random(2), simhash._golay()
    for _ in range(200):
        a = rng.getrandbits(63)
        b = a ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))
        one, two = simhash._keys(np.array([a, b]), code)
        assert set(one.tolist()) & set(two.tolist())


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(3)
    shared, other = _words(rng, 70), _words(rng, 55)
    texts = [*ODD]
    for k in range(12):
        part = shared[: 52 + k] if k % 2 else shared
        texts.append(" ".join(_words(rng, 30) + part + _words(rng, 20) + (other if k % 3 == 0 else [])))
    texts.append(" ".join(_words(rng, 300)))
    got = {r.doc_id: {(s["first"], s.end) for s in r.spans} for r in suffix_dedup.repeated_passages(_docs(spark, texts)).collect()}
    seen, expected = set(), defaultdict(set)
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        for s in range(len(words) - suffix_dedup.PASSAGE + 1):
            passage = tuple(words[s : s + suffix_dedup.PASSAGE])
            if passage in seen:
                expected[i].update(range(s, s + suffix_dedup.PASSAGE))
            seen.add(passage)
    covered = {i: {w for a, b in spans for w in range(a, b)} for i, spans in got.items()}
    assert covered == dict(expected)
    kept = {r.doc_id: r.text for r in suffix_dedup.without_repeats(_docs(spark, texts)).collect()}
    assert kept[len(texts) - 1] == texts[-1] and kept[8] == texts[8]
    assert sum(" ".join(shared) in (t or "") for t in kept.values()) == 1


def test_passages_with_half_equal_hashes_are_told_apart(spark):
    import numpy as np

    rng = random.Random(10)
    shared, n = _words(rng, 60), 1 << 18
    # The last 49 shared words, each time with another word after them.
    words = np.tile(suffix_dedup.word_hashes(" ".join([*shared[-49:], "x"])), n)
    words[49::50] = suffix_dedup.word_hashes(" ".join(f"w{k}" for k in range(n)))
    starts = np.arange(n) * 50
    half = suffix_dedup._span_hashes(words, starts, starts + 50).astype(np.uint32)
    order = np.argsort(half, kind="stable")
    at = np.flatnonzero(half[order][1:] == half[order][:-1])[0]
    texts = [" ".join([*shared, w, *_words(rng, 60)]) for w in ("other", f"w{order[at]}", f"w{order[at + 1]}")]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in suffix_dedup.repeated_passages(_docs(spark, texts)).collect()}
    assert found == {1: [(0, 60)], 2: [(0, 60)]}


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(4)
    texts = [*ODD, *(" ".join(_words(rng, rng.randint(1, 300))) for _ in range(200))]
    sources = [None if i % 17 == 0 else "abc"[min(i % 5, 2)] for i in range(len(texts))]
    docs = _docs(spark, texts, source=sources)
    rows = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    taken, target, size = Counter(), {}, {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split())
        assert r.taken in (0, r.size, 2 * r.size)
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]], size[sources[r.doc_id]] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 0.02 * target[source] + 3
    assert sorted(rows) == sorted(mixing.mix(docs).collect())


def test_pieces_equal_the_library_without_dropout_and_always_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_dropout.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "It is a plain sentence, repeated.\n  Twice", "x" * 700, "日本語 <0x0A> </s>"]
    plain = piece_dropout.encode_documents(_docs(spark, texts), path, dropout=0).collect()
    for r in plain:
        if "▁" not in (texts[r.doc_id] or ""):
            assert r.pieces == library.encode(texts[r.doc_id] or "")
    first, again, other = (
        {r.doc_id: r for r in piece_dropout.encode_documents(_docs(spark, texts), path, 0.3, seed).collect()} for seed in (1, 1, 2)
    )
    assert first == again and first != other
    assert all(r.decodes for rows in (first, other) for r in rows.values())


def test_every_occurrence_of_a_word_may_be_cut_otherwise(monkeypatch):
    vocabulary = piece_dropout.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], piece_dropout.MODEL))
    for word in ("a", "I", "s"):  # a space and a letter, so a single merge
        pieces = piece_dropout.Encoder(vocabulary, 0.1, 3).encode([" ".join([word] * 500)] * 10, list(range(10)))
        assert 0.08 < sum(len(p) - 500 for p in pieces) / 5000 < 0.12
    rng = random.Random(9)
    texts = [" ".join(_words(rng, 200, "aeinrst") + ["understanding", "the"] * 50) for _ in range(5)]
    together = piece_dropout.Encoder(vocabulary, 0.3, 1).encode(texts, [5, 6, 7, 8, 9])
    monkeypatch.setattr(piece_dropout, "SIDE_BY_SIDE", 0)
    alone = piece_dropout.Encoder(vocabulary, 0.3, 1).encode(texts, [5, 6, 7, 8, 9])
    assert [p.tolist() for p in together] == [p.tolist() for p in alone]


def test_piecewise_hashes_survive_edits(spark):
    rng = random.Random(5)
    a, b = " ".join(_words(rng, 800)), " ".join(_words(rng, 800))
    one, edited, far, blank = (piecewise_hash._signature(t) for t in (a, a[:3000] + "new" + a[3010:], b, None))
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(one, edited), (one, far), (one, one), (blank, blank)], "a string, b string")
    close, distant, same, empty = [r[0] for r in df.select(piecewise_hash.likeness(F.col("a"), F.col("b"))).collect()]
    assert close > 0.85 and distant < 0.3 and same == empty == 1


def test_piecewise_hashes_cover_all_of_a_repetitive_text(spark):
    import numpy as np
    from pyspark.sql import functions as F

    rng = random.Random(12)
    while True:  # a line with a boundary in every repeat
        opening = ("".join(rng.choices("abcdefgh ", k=127)) + "\n") * 140
        if len(piecewise_hash._boundaries(np.frombuffer(opening.encode(), np.uint8), 1024)) > 130:
            break
    one, two = (piecewise_hash._signature((opening + " ".join(_words(rng, 9000)))[:60_000]) for _ in range(2))
    near = spark.createDataFrame([(one, two)], "a string, b string").select(piecewise_hash.likeness(F.col("a"), F.col("b")))
    assert near.first()[0] < 0.5
    for signature in (one, two, piecewise_hash._signature("\0" * 100_000)):
        assert max(map(len, signature.split(":")[1:])) <= piecewise_hash.MOST_LETTERS


def test_quality_figures_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [*ODD, " ".join(_words(rng, 40) * 2), " ".join(_words(rng, 60)), "a b\na b\n c #$\n" + " ".join(_words(rng, 30))]
    for r in quality_rules.judge(_docs(spark, texts)).collect():
        text = texts[r.row.doc_id] or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = quality_rules.clean(_docs(spark, texts)).collect()
    assert texts[len(ODD) + 1] in {r.text for r in kept}


def test_failing_lines_are_cut_and_heavy_losses_rejected(spark):
    prose = "The river rose after two days of rain, and the lower road stayed closed until noon."
    prose_too = "See https://example.org/map for the closed roads & bridges (in 2021), or ask at the town hall!"
    bad = [
        "Home » News » Weather",
        "https://example.org/a www.example.org/b",
        "© 2021 Example Verlag",
        "WIN!!! NOW!!! free",
        "### $$$ deal",
        "Read our Privacy Policy",
        "Alle Rechte vorbehalten",
    ]
    texts = ["\n".join([prose, line, "", prose_too]) for line in bad] + ["\n".join([bad[0]] * 3 + [f"{i} » {i}" for i in range(9)])]
    phrases = (*quality_rules.BOILERPLATE, "alle rechte vorbehalten")
    kept = {r.doc_id: r.text for r in quality_rules.clean(_docs(spark, texts), phrases=phrases).collect()}
    assert kept == {i: f"{prose}\n\n{prose_too}" for i in range(len(bad))}


def test_languages_are_told_apart(spark):
    rng = random.Random(7)
    letters = {"xx": "abcdefgh", "yy": "klmnopqr"}
    learned = spark.createDataFrame(
        [(lang, " ".join(_words(rng, 60, letters[lang]))) for lang in letters for _ in range(20)], "lang string, text string"
    )
    samples = language_id.learn(learned)
    from pyspark.sql import functions as F

    texts = [" ".join(_words(rng, 20, letters["xx"])), " ".join(_words(rng, 20, letters["yy"])), None, "12 !", ""]
    found = _docs(spark, texts).select("doc_id", language_id.identify(F.col("text"), samples).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in found] == ["xx", "yy", "und", "und", "und"]


def test_toxic_documents_score_higher(spark):
    rng = random.Random(8)
    texts = [" ".join(_words(rng, 40) + (["grumblefoo", "you"] if i % 3 == 0 else [])) for i in range(400)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(_docs(spark, texts), labels).collect()}
    assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values())
    assert min(found[i] for i in range(300, 400) if i % 3 == 0) > max(found[i] for i in range(300, 400) if i % 3)
    none = toxicity.score(_docs(spark, texts), labels.where("toxic = 0")).collect()
    assert {r.score for r in none} == {0.0}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/x">Home</a></nav>
<div class="cookie notice">We use cookies on this site, as all do.</div>
<article><h1>A title</h1><p>First &amp; <b>best</b>
paragraph.<p>Second <a href="/y">one</a> with some more words.</article>
<div id="comments"><p>I do not agree with any of this at all.</p></div><footer>&copy; us</footer></body></html>"""


def test_page_text_leaves_furniture_out(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "<nav>x")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found == {1: "A title\nFirst & best paragraph.\nSecond one with some more words.", 2: "", 3: ""}


def test_wrappers_of_an_article_do_not_hide_it():
    tree = html_text.grow(list(html_text.LABELLED))
    text = " ".join(["Plain words of a long paragraph that belongs to the article itself."] * 4)
    article = f"<article><p>{text}</p></article>"
    for wrapper in (
        '<div class="overflow-hidden">',
        '<div style="overflow:hidden">',
        '<div aria-hidden="false">',
        '<div class="content has-sidebar">',
        '<div class="widget">',
        '<form action="/">',
    ):
        end = f"</{wrapper[1:].split()[0]}>"
        comments = f'<div id="comments"><article><p>{text} No!</p></article></div>'
        assert html_text.main_text(wrapper + article + end, tree) == text, wrapper
        assert html_text.main_text(f"{wrapper}<main>{article}{comments}</main>{end}", tree) == text, wrapper
    assert html_text.main_text(f'<form id="f"><div><p>{text}</p></div></form>', tree) == text
    for hidden in ("<div hidden>", '<div HIDDEN="">', '<div style="color:red; display: none">', '<div class="cookie-banner">'):
        assert html_text.main_text(f"{article}{hidden}<p>{text} Again.</p></div>", tree) == text, hidden


def test_archive_records_refer_to_their_response(spark, tmp_path):
    body = PAGE.encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Test: 1\r\n\r\n" + body
    head = (
        "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\n"
        f"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n"
    )
    records = [head.format("response").encode() + http + b"\r\n\r\n", head.format("request").encode() + http, None, b"", b"junk"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "id long, record binary")
    found = warc_derivatives.derive(df, "id")
    rows = {r.warc_type: r for r in found.collect()}
    assert set(rows) == {"metadata", "conversion"} and {r.id for r in rows.values()} == {0}
    for r in rows.values():
        assert r.refers_to == r.fields["WARC-Refers-To"] == "<urn:uuid:1>"
        assert r.fields["WARC-Refers-To-Payload-Digest"] == "sha1:ABC"
        assert int(r.fields["Content-Length"]) == len(r.block.encode())
    assert '"X-Test": "1"' in rows["metadata"].block and "First & best" in rows["conversion"].block
    warc_derivatives.write_records(found, str(tmp_path / "out"))
    text = "".join(r[0] for r in spark.read.text(str(tmp_path / "out"), wholetext=True).collect())
    assert text.count("WARC/1.1\r\n") == 2 and text.endswith("\r\n\r\n")


def test_rows_with_null_or_repeated_ids_are_kept(spark):
    rng = random.Random(13)
    texts = [" ".join(_words(rng, 80)) for _ in range(6)]
    rows = [(i, t, None, "a", len(t)) for i, t in zip([None, None, 1, 1, 2, 3], texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[5]], SCHEMA)  # two rows come twice
    assert sorted(r.text for r in simhash.keep_one(docs).collect()) == sorted(texts)
    assert sorted(r.text for r in suffix_dedup.without_repeats(docs).collect()) == sorted(texts)
    mixed = Counter(r.text for r in mixing.mixed(docs).collect())
    words = sum(n * len(t.split()) for t, n in mixed.items())
    assert set(mixed) == set(texts) and words == 1.5 * 80 * 8


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, ["x"]).where("doc_id < 0")
    for result in (
        simhash.near_duplicates(docs),
        simhash.keep_one(docs),
        suffix_dedup.without_repeats(docs),
        mixing.mixed(docs),
        quality_rules.clean(docs),
        piece_dropout.encode_documents(docs),
    ):
        assert result.collect() == []
