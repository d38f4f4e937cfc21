"""Operators on whole tables, odd rows included. All rows here are made up for the tests."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest

import corpus_pipeline
from skyledger.llm import contamination, jobs, language, lattice, minhash, mixing, quality, surrogates, token_files, urls

DOCS = "doc_id bigint, text string, lang string, source string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and long texts, repeated rows, and a column named like an operator's own."""
    text = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, text, "en", "a", "x"), (2, text.upper(), "en", "a", "x"), (3, text + " more", "en", None, "x"), (4, None, None, None, None),
        (5, "", "en", "b", "x"), (6, "short text", "fr", "b", "x"), (6, "short text", "fr", "b", "x"), (None, text, "en", "b", "x"),
        (7, " ".join(f"w{i % 977}x{i}" for i in range(60_000)), "en", "c", "x"), (8, "!!! ...", "en", "c", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_url_rules(spark):
    pages = [
        (1, "http://WWW.Example.com/en/1?q"), (2, "https://a.example.com/en/"), (3, "http://example.com/fr"), (4, "http://x.net/es/1"),
        (5, None), (6, "no scheme"), (7, "http://notexample.com/en/1"), (8, "http://x.org#a"), (8, "http://x.org#a"), (9, "http://com"),
    ]
    rules = spark.createDataFrame([*jobs.URL_RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == [
        (1, "www.example.com", "/en/1", "www.example.com/en/", "allow"), (2, "a.example.com", "/en/", "example.com/en/", "block"),
        (3, "example.com", "/fr", "com/", "allow"), (4, "x.net", "/es/1", "net/es/", "block"), (5, "", "", None, "allow"),
        (6, "", "", None, "allow"), (7, "notexample.com", "/en/1", "com/", "allow"), (8, "x.org", "", None, "allow"),
        (8, "x.org", "", None, "allow"), (9, "com", "", None, "allow"),
    ]
    assert urls.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), rules).count() == 0


def test_url_ranges_share_wide_rules(spark, monkeypatch):
    monkeypatch.setattr(urls, "RANGE_ROWS", 10)
    pages = spark.range(500).selectExpr("id as page_id", "concat('http://h', id % 50, '.com/', if(id % 2 = 0, 'en', 'fr')) as url")
    rules = spark.createDataFrame([("com", "/", "allow"), ("com", "/fr", "block"), ("h7.com", "/fr", "allow")], "host string, path string, verdict string")
    got = collections.Counter((r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect())
    assert got == {("com/", "allow"): 250, ("com/fr", "block"): 240, ("h7.com/fr", "allow"): 10}


def test_near_duplicates(docs):
    got = {(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicate_groups(docs).collect()}
    assert got == {
        (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (None, None, True), (7, 7, True), (8, 8, True),
    }
    left = minhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert collections.Counter(r.doc_id for r in left.collect()) == {x: 1 for x in (None, 1, 4, 5, 6, 7, 8)}
    assert minhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_of_copies_are_one_group(spark):
    """Each text differs from the next by two words, so the ends of the chain have little in common."""
    texts = [(i, " ".join(f"x{j}" for j in range(2 * i, 2 * i + 80))) for i in range(40)]
    got = minhash.near_duplicate_groups(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_mix(docs, spark):
    got = mixing.mix_sources(docs, (5, 2, 1)).collect()
    assert len(got) == docs.count() and all(0 <= r.copies <= 3 for r in got)
    assert sum({r.row.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    assert mixing.mixed_documents(docs, (5, 2, 1)).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), (5, 2, 1)).count() == 0
    many = spark.range(20_000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 37 as int)) as text", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', null)) as source")
    taken, target = collections.Counter(), {}
    first = mixing.mix_sources(many, (5, 2, 1)).collect()
    for r in first:
        taken[r.row.source] += r.copies * r.size
        target[r.row.source] = r.target
    assert all(taken[s] == pytest.approx(target[s], rel=0.002) for s in target)
    assert {(r.row.doc_id, r.copies) for r in first} == {(r.row.doc_id, r.copies) for r in mixing.mix_sources(many, (5, 2, 1)).collect()}


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1)).collect()}
    assert got == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 1980 / 3, None: 0})


def test_token_files(docs, spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    tokenizer = jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    token_files.write_token_files(docs, path, tokenizer, 2, drops_space=True)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain, start = token_files.TextEncoder(tokenizer), 0
    expected = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert len(rows) == len(expected)
    for row, doc in zip(rows, expected):
        ids = np.frombuffer(plain.encode([doc.text or ""])[0], np.uint32).tolist() + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.input_ids) == (doc.doc_id, start, len(ids), ids)
        start += len(ids)


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 64))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    for i, v in enumerate(base[:40]):
        noise = rng.normal(size=64)
        noise -= noise @ v / (v @ v) * v
        cosine = 0.94 if i % 2 else 0.92
        near = v / np.linalg.norm(v) + np.sqrt(1 / cosine**2 - 1) * noise / np.linalg.norm(noise)
        rows.append((100 + i, near.tolist(), i % 2))
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, base[0].tolist(), None), (301, base[1].tolist(), 1), (302, base[1].tolist(), 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.near_duplicate_vectors(frame).collect()}
    found = sum(got[100 + i][1] == i for i in range(1, 40, 2))
    assert found >= 19 and all(got[100 + i] == (0, 100 + i) for i in range(0, 40, 2))
    assert got[301] == (got[1][0], 1) and got[1][0] >= 1
    assert all(got[i] == (0, i) for i in (200, 201, 202, 203, 204, 300, 302))


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    """A task never holds all vectors that look into a cell, however many near copies there are."""
    meet = lattice._meet

    def bounded(table, most_signs):
        keys = [name for name in table.column_names if name == "_cell" or name.endswith("_block")]
        assert max(table.group_by(keys).aggregate([([], "count_all")])["count_all"].to_pylist(), default=0) < 150
        return meet(table, most_signs)

    monkeypatch.setattr(lattice, "_meet", bounded)
    monkeypatch.setattr(lattice, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(5)
    copies = rng.normal(size=32) + 0.001 * rng.normal(size=(300, 32))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(copies)], "vec_id bigint, embedding array<double>, label int")
    got = lattice.near_duplicate_vectors(frame).collect()
    assert len(got) == 300 and {(r.n_links, r.component_id) for r in got} == {(299, 0)}


def test_surrogates_differ_in_documents_without_an_id(spark):
    """So many surnames that some have to draw again."""
    names = [f"Q{a}{b}" for a in "abcdefghijklmnopq" for b in "abcdefghijklmnopqr"]
    people = spark.createDataFrame([(None, f"Mr {name} came") for name in names], "doc_id bigint, text string")
    got = [r.text for r in surrogates.replace_personal_data(people, b"key").collect()]
    assert len(got) == len(set(got)) == len(names)


def test_languages_of_copied_texts_and_texts_without_letters(spark):
    """A language whose rows are mostly copies of one made-up text is learned like the others."""
    rows = [("xx", "zuko mirat polen dwa")] * 400 + [("fr", f"le chat numéro {i} dort dans la maison") for i in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert set(model.samples) == {"xx", "fr"}
    asked = spark.createDataFrame([("½ ② 7",), ("zuko mirat",), ("",)], "text string")
    assert [r.lang_pred for r in language.identify_language(asked, model).collect()] == ["und", "xx", "und"]


def test_empty_tables_and_clashing_names(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    one = spark.createDataFrame([(1, "Mr Smith", 5, 6, 7)], "doc_id bigint, text string, _attempts int, _hash int, _row int")
    assert quality.score_quality(one, quality.learn_quality(none, labels)).first().quality_score == 0.5
    changed = surrogates.replace_personal_data(one, b"key")
    assert changed.columns == [*one.columns, "n_replaced"] and tuple(changed.first())[2:] == (5, 6, 7, 1)
    assert surrogates.replace_personal_data(none, b"key").count() == 0


def test_personal_data_and_language_and_quality(docs, spark):
    people = spark.createDataFrame([(1, "mail a1@b.example.com"), (2, None), (3, "A1@B.example.com and c2@b.example.com")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(people, b"key").collect()}
    assert got[2] is None and got[1].split()[1].lower() == got[3].split()[0].lower() != got[3].split()[2]
    model = language.learn_languages(docs)
    found = [(r.lang_pred, r.lang_accepted) for r in language.identify_language(docs, model).where("text is null or doc_id in (5, 8)").collect()]
    assert found == [("und", False)] * 3 and language.keep_identified(docs, model).columns == docs.columns
    assert language.identify_language(docs, language.learn_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0
    labels = spark.createDataFrame([(1, 1), (8, 0), (None, 1), (5, None)], "doc_id bigint, quality int")
    scores = [r.quality_score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    bench = spark.createDataFrame([(1, "word1 word2 word3"), (2, None), (3, "...")], "item_id bigint, text string")
    assert contamination.drop_contaminated(docs, bench).count() == 6
    assert contamination.drop_contaminated(docs, bench.where("item_id > 1")).count() == 10


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    tested = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert tested.selectExpr("avg(cast(lang = lang_pred as int))").first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    tested = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert tested.selectExpr("avg(cast(quality = predicted as int))").first()[0] > 0.97


def test_pipeline(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.columns == ["doc_id", "start", "n_tokens", "input_ids"] and tokens.count() > 50
