"""Corpus operators against brute force, exact round trips and held-out labels; all texts here are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from intakeflow.llm import language, leaks, lines, mixing, near_duplicates, pages, quality, repeats, tokens, vectors
from intakeflow.llm.components import connected_components
from intakeflow.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, lang string, source string, extra string"
WORDS = "river stone cloud window paper garden silver morning engine harbour ticket yellow copper market lantern".split()


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, a shared passage, a periodic text, and null, empty, blank and short ones."""
    base, passage = prose(1, 200), " ".join(prose(2, 60))
    found: dict[int, str | None] = {0: " ".join(base), 1: " ".join(base), 2: None, 3: "", 4: " \n\t", 5: "one", 6: "One", 7: "ab " * 400, 8: "é" * 300}
    for k in range(10, 30):
        near = list(base)
        near[(k * 7) % 200] = f"changed{k}"
        found[k] = " ".join(near)
    for k in range(30, 45):
        found[k] = " ".join(prose(k, 30)) + " " + passage + " " + " ".join(prose(k + 100, 30))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None) for i, t in texts.items()], SCHEMA)


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents, width=2).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("crowded", [100_000, 2])
def test_repeats_equal_brute_force(documents, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[i] = (len(data), int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(documents).collect()}
    assert found == expected


def test_token_shards_round_trip(spark, texts):
    rows = [*texts.items(), (50, "a  b"), (51, " lead trail "), (52, "a \n b\n\n  c"), (53, "it's 're <|endoftext|> x<|endoftext|>y"), (54, "中文 字 🙂")]
    tokenizer, start, expected = Tokenizer.from_file(tokens.tokenizer_path()), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = tokens.token_table(spark.createDataFrame(rows, "doc_id long, text string"), tokens.tokenizer_path()).collect()
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("text", ["a \u00a0 \u00a0 b", "a \u00a0 b \u00a0\u00a0 \u00a0 c", "a \n \n\n b", "a\n b \nc", "a\tb \t c", "a \u2003 \u3000 b\r\nc", "a\nb c\n\nd", "Stra\u00dfe$$$ \u4e2d\u6587.\n\u00ed\u00ad don't, l'\u00e9t\u00e9%% x\nfin...", "a\u0301 <|endoftext|> b<|endoftext|>"])
def test_ids_of_any_text_are_the_tokenizers_own(text):
    with open(tokens.tokenizer_path(), encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([text, "plain words", text + " end"])]
    assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in (text, "plain words", text + " end")]


@pytest.mark.parametrize("n", [0, 1, 8, 4096, 5000])
def test_wavelet_matrix_answers_from_the_compressed_form(n):
    values = np.random.default_rng(n).zipf(1.3, n) % 50257
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 16).to_bytes())
    assert (matrix.tokens() == values).all() and matrix.count(70_000) == 0
    for place in range(0, n, 97):
        token = int(values[place])
        before = int((values[:place] == token).sum())
        assert (matrix[place], matrix.count(token, place), matrix.locate(token, before)) == (token, before, place)


def test_language_learns_from_other_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").filter("held_out").join(documents, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert found > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, language.PieceModel([b"a"])).collect()} == {"und"}


def test_quality_keeps_good_documents_and_rejects_bad_ones(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    judged = quality.document_quality(spark, root).join(labels.filter("toxic = 0"), "doc_id")
    share = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1


def test_quality_rejects_toxic_documents_it_has_no_label_of(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    unseen = labels.filter("quality = 1 AND toxic = 1 AND pmod(xxhash64(doc_id), 4) = 1").select("doc_id")
    judged = quality.judge(spark.read.parquet(f"{root}/documents.parquet"), labels.join(unseen, "doc_id", "left_anti")).select("doc_id", "kept").checkpoint()
    n, kept = judged.join(unseen, "doc_id").agg(F.count("*"), F.count_if("kept")).first()
    assert n > 50 and kept < 0.1 * n
    assert judged.join(labels.filter("quality = 1 AND toxic = 0"), "doc_id").agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.99


def test_next_bytes_have_probabilities_that_sum_to_one(spark):
    text = spark.createDataFrame([(" ".join(prose(4, 400)),), (None,), ("",)], "text string")
    contexts = [int.from_bytes(c, "big") for c in (b"rive", b"xxri", b"\xff\xfe\xfd\xfc")]
    wanted = spark.createDataFrame([(c << 8 | last,) for c in contexts for last in range(256)], "gram long")
    found = {r.gram: r.p for r in quality.probabilities(wanted, quality.count_sequences(text).checkpoint()).collect()}
    for c in contexts:
        assert sum(found[c << 8 | last] for last in range(256)) == pytest.approx(1)
    assert found[contexts[0] << 8 | ord("r")] > 0.9


@pytest.mark.parametrize("common", [1_000_000, 50])
def test_quality_of_odd_rows(spark, monkeypatch, common):
    monkeypatch.setattr(quality, "COMMON", common)
    rows = [(k, " ".join(prose(k, 60)), "en" if k % 2 else None, "s", None) for k in range(40)] + [(50, None, "en", "s", None), (51, "", "xx", None, None), (None, "#%&@" * 90, "en", "s", None), (1, "#%&@" * 90, "en", "s", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, 1, None) for k in range(2, 40)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    found = quality.judge(documents, labels).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or -1) for r in found if not r.kept) == [-1, 1, 50, 51]


def fewest_edits(item: str, text: str) -> int:
    """Edits between an item and the stretch of a text that is nearest to it."""
    cost = [0] * (len(text) + 1)
    for letter in item:
        row = [cost[0] + 1]
        for k, other in enumerate(text):
            row.append(min(cost[k] + (letter != other), cost[k + 1] + 1, row[k] + 1))
        cost = row
    return min(cost)


@pytest.mark.parametrize("pass_bytes", [leaks.PASS_BYTES, 200])
def test_leaks_equal_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(leaks, "PASS_BYTES", pass_bytes)
    choose = random.Random(3)
    items = {k: " ".join(prose(100 + k, 30))[: choose.randint(45, 100)].strip() for k in range(12)}
    rows = []
    for k in range(150):
        text = list(items[k % 12])
        for _ in range(choose.randint(0, 9)):
            place = choose.randrange(len(text))
            text[place : place + choose.randint(0, 1)] = choose.choice(["", "x", "q "])
        rows.append((k, " ".join(prose(k, 8)) + " " + "".join(text) + " " + " ".join(prose(k + 1, 8))))
    expected = {(k, i): edits for k, text in rows for i, item in items.items() if (edits := fewest_edits(item, text)) <= int(len(item) * leaks.EDIT_RATE)}
    assert 20 < len(expected) < 140
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.edits for r in leaks.find_leaks(documents, benchmark).collect()} == expected
    assert {r.doc_id for r in leaks.drop_leaks(documents, benchmark).collect()} == {k for k, _ in rows} - {k for k, _ in expected}


def test_leaks_are_found_with_edits(spark):
    item = " ".join(prose(7, 25))
    edited = item[:40] + "x" + item[41:90] + item[92:]
    rows = [(1, "before " + item + " after"), (2, "before " + edited + " after"), (3, " ".join(prose(8, 80))), (4, None), (5, ""), (6, item.upper())]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item), (10, None), (11, "tiny")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(documents, benchmark).collect()} == {(1, 9), (2, 9), (6, 9)}
    assert {r.doc_id for r in leaks.drop_leaks(documents, benchmark).collect()} == {3, 4, 5}


def test_mix_reaches_target_shares(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 10 else "small", None) for i in range(20_000)] + [(None, None, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    counts = {r["source"]: r["count"] for r in mixing.mix(documents, mixing.source_rates(documents, weights)).groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05) and None not in counts


def test_recurring_lines_stay_once(spark):
    rows = [(i, f"{' '.join(prose(i, 9))}\nUser logged in as {WORDS[i]} from host {i} at noon") for i in range(8)] + [(8, None), (9, "")]
    found = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (t if i in (0, 8, 9) else t.split("\n")[0], int(0 < i < 8)) for i, t in rows}


def test_short_recurring_lines_stay_once(spark):
    rows = [(i, f"{' '.join(prose(i, 9))}\nAll rights reserved.\n}}\nPage {i}") for i in range(6)]
    found = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (t.replace("All rights reserved.\n", "") if i else t, int(i > 0)) for i, t in rows}


def test_long_lines_of_two_documents_stay_once(spark):
    shared = " ".join(prose(90, 12))
    rows = [(1, f"{shared}\nSee you soon"), (2, f"own words\n{shared}\nSee you soon"), (3, shared.replace(" ", " 1 ", 1)), (4, shared.replace(" ", " 2 ", 1))]
    found = {r.doc_id: r.text for r in lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {2: "own words\nSee you soon"}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors_ = [(centres[k % 40] + 0.09 * (k % 5) * rng.standard_normal(16)).tolist() for k in range(300)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors_)] + [(300, vectors_[0], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, vectors_[0], None)]
    links, group = dict.fromkeys((r[0] for r in rows), 0), {r[0]: r[0] for r in rows}
    for (a, x, p), (b, y, q) in combinations([r for r in rows if r[0] <= 300], 2):
        if p == q and np.dot(x, y) / np.sqrt(np.dot(x, x) * np.dot(y, y)) >= 0.93:
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {i: (links[i], group[i]) for i in links}


def test_pages(spark):
    noise = "<nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div><script>var a='<p>no</p>'</script>"
    article = f"<html><body>{noise}<article><h1>A &amp; B</h1><p>One\n two<b> three</b></p><div class=comments>First!</div></article><footer>Bye</footer>"
    shared = "<p>this long line stands on every single page of the host</p>"
    rows = [(1, "http://a.example/1", article), (2, "http://b.example/1", f"<p>own first</p>{shared}"), (3, "http://b.example/2", f"{shared}<p>own second</p>"), (4, None, None), (5, "x", "")]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nOne two three", 2: "own first", 3: "own second", 4: "", 5: ""}


def test_what_a_host_repeats_counts_on_pages_with_an_article_too(spark):
    # Made-up pages whose menu has no telling markup.
    menu = "<div>all news sports weather culture travel money science health archive contact</div>"
    rows = [
        (1, "http://a.example/1", f"{menu}<article><p>{'a long story about the harbour ' * 9}</p></article>"),
        (2, "http://a.example/2", f"{menu}<p>a page without an article</p>"),
        (3, "http://a.example/3", f"{menu}<div>no. 3</div><article><p>short but whole</p></article>"),
    ]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: ("a long story about the harbour " * 9).strip(), 2: "a page without an article", 3: "short but whole"}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 130), 100)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (near_duplicates.near_duplicates(empty), repeats.remove_repeats(empty), quality.judge(empty, labels), lines.drop_recurring_lines(empty), mixing.mix(empty, mixing.source_rates(empty)), tokens.token_table(empty, tokens.tokenizer_path())):
        assert result.count() == 0


def test_languages_of_strange_scripts_have_numbers():
    # Made-up books of 80 million words each, and a text with letters that neither has.
    model = language.PieceModel([b" river", b" Fluss", b"er", *(bytes([b]) for b in range(256))])
    model.fit({"en": Counter({"river": 80_000_000, "her": 5}), "de": Counter({"fluss": 80_000_000, "der": 5})})
    (lang,), (score,) = language.LanguageScorer(model).predict(["river river " + "\u12a0\u12c8" * 300 + " river her"])
    assert lang == "en" and 0.5 < score <= 1


def test_all_cuts_of_a_word_are_summed():
    model = language.PieceModel([b" ab", b"ab", b"abababab", *(bytes([b]) for b in range(256))])
    model.languages, model.p = ["x"], np.append(np.random.default_rng(0).random(259) / 50, 0)[:, None]
    pieces = {p: model.p[k, 0] for k, p in enumerate([b" ab", b"ab", b"abababab", *(bytes([b]) for b in range(256))])}

    def total(word):
        return sum(pieces[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces) if word else 1

    words = ["abababab", "b", "abcab"]
    assert model.score(words)[:, 0] == pytest.approx([np.log(total(b" " + w.encode())) for w in words])


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<article><p>First.<p class='ad'>Buy now<p>Real one<p>Real two</article>", ["First.", "Real one", "Real two"]),
        ("<article><ul><li>One<li class=promo>Buy<li>Two</ul><p class=alert>Mind the gap.</p></article>", ["One", "Two", "Mind the gap."]),
        ("<article><p title=it's>two</p><p title='a > b' class=\"x\">three &amp;lt; &lt;b&gt;</p></article>", ["two", "three &lt; <b>"]),
        ("<article>Short teaser</article><div id=content><p>" + "The real text is long. " * 9 + "</div>", ["Short teaser", ("The real text is long. " * 9).strip()]),
        ("<body><div class=banner>Buy<div><p>Real text</p></div><p>More</body>", ["Real text", "More"]),
        ("<nav><a>Home</a></nav><main><header><h1>Title</h1></header>Text<form>Name</form></main><footer>End</footer>", ["Title", "Text"]),
        ("<article><p>Open <b>bold<p>Next<script>var a = '<p>'", ["Open bold", "Next"]),
        ("a < b <", ["a < b <"]),
    ],
)
def test_blocks_of_odd_markup(page, expected):
    assert pages.blocks(page)[0] == expected


def test_short_items_are_searched_exactly(spark):
    rows = [(1, "So it says: Answer is forty-two."), (2, "the answers is forty-two"), (3, "answer is forty-three"), (4, "x 1066 y"), (5, "x 10667 y"), (6, "Answer  is\nforty-two")]
    benchmark = spark.createDataFrame([(7, "answer is forty-two"), (8, "1066"), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found == {(1, 7), (4, 8)}


def test_high_rates_are_reached(spark):
    rates = spark.createDataFrame([("rare", 20_000.0), ("none", 0.0), ("some", 0.7)], "source string, rate double")
    rows = spark.createDataFrame([(k, "t", s) for k, s in enumerate(["rare"] * 3 + ["none"] + ["some"] * 3000)], "doc_id long, text string, source string")
    counts = {r["source"]: r["count"] for r in mixing.mix(rows, rates).groupBy("source").count().collect()}
    assert counts["rare"] == pytest.approx(60_000, rel=0.02) and counts["some"] == pytest.approx(2100, rel=0.1) and "none" not in counts


def test_columns_with_names_used_inside_stay_as_they_are(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    names = ["copy", "place", "row_key", "_doc", "row", "n", "id", "spans", "dropped"]
    documents = spark.read.parquet(f"{root}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for stage in (quality.keep_good, near_duplicates.keep_one_of_each, leaks.drop_contaminated, mixing.mix_sources):
        found = stage(spark, documents, root)
        assert found.columns == documents.columns
        assert found.count() > 0 and found.filter(" OR ".join(f"{name} <> concat('{name}', doc_id)" for name in names)).count() == 0
    found = lines.drop_recurring_lines(documents)
    assert found.columns[:-2] == documents.columns and found.filter("_doc <> concat('_doc', doc_id)").count() == 0
    assert mixing.mix(documents, mixing.source_rates(documents)).columns == [*documents.columns, "copy_", "place_"]


def test_pipeline_tokenizes_what_its_stages_keep(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = corpus_pipeline.run(spark, root)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = found.orderBy("start").collect()
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    labels = spark.read.parquet(f"{root}/labels.parquet")
    kept = found.select("doc_id").distinct().join(labels, "doc_id").groupBy("quality").count().collect()
    assert {r["quality"]: r["count"] for r in kept}.get(0, 0) < 0.2 * labels.filter("quality = 0").count()
