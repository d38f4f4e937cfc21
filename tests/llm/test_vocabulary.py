"""Byte pairs, whitening and spelling variants against plain versions. All rows here are made up for the tests."""

from __future__ import annotations

import base64
import random
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from skyledger.llm import byte_pairs, jobs, spelling, whitening


def test_byte_pairs_equal_the_tokenizer_and_decode_to_the_text(spark):
    texts = [
        None, "", "a" * 3000, "Hello  world\n\n it's  ", "=-" * 300, "日本語 <|endoftext|> é\x00", "don't " * 400, "don't " * 400,
        "".join(random.Random(1).choices("abcdefgh", k=600)),
    ]
    path = jobs.tokenizer_path(jobs.BYTE_RANKS)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=jobs.BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumnRenamed("id", "decoded_from")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path, jobs.BYTE_PATTERN), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_pairs.encode_texts(docs.limit(0), path, jobs.BYTE_PATTERN).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_leading_components_of_any_covariance(seed):
    numbers = np.random.default_rng(seed)
    size = numbers.integers(1, 12)
    factor = numbers.integers(-3, 4, (size, numbers.integers(1, 14))).astype(float)
    matrix = factor @ factor.T if seed % 4 else np.diag(numbers.integers(0, 3, size).astype(float))
    want = np.linalg.eigvalsh(matrix)[::-1]
    for shift in numbers.normal(size=5) * 9 + 0.01:
        assert whitening.eigenvalues_above(matrix, shift) == (want > shift).sum()
    values, vectors = whitening.leading_components(matrix, 4)
    want = want[want > 1e-9][:4]
    assert np.allclose(values, want) and np.allclose(vectors @ vectors.T, np.eye(len(want)))
    assert np.allclose(vectors @ matrix @ vectors.T, np.diag(want), atol=1e-8)


def test_whitening_counts_equal_vectors_once_and_skips_unusable_ones(spark):
    numbers = np.random.default_rng(3)
    good = [(i, numbers.normal(size=5).tolist()) for i in range(60)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0]), (102, [float("nan")] * 5), (103, [float("inf")] * 5), (104, good[0][1]), (105, [])]
    rows = spark.createDataFrame(good + odd, "vec_id bigint, embedding array<double>")
    got = {row.vec_id: row for row in whitening.whiten(rows, whitening.fit_whitening(rows)).collect()}
    steps = np.floor(256 * np.array([vector for _, vector in good]))
    sums = steps.sum(0)
    centred = steps - sums / 60
    shares = np.linalg.eigvalsh(centred.T @ centred)[::-1]
    assert all(got[i].whitened is None for i in (100, 101, 102, 103)) and got[105].whitened == []
    assert got[104].whitened == got[0].whitened and got[0].fitted == 60 and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, shares[:4] / shares.sum())
    assert [got[i].deviation for i in range(60)] == ((60 * steps - sums) ** 2).sum(1).astype(int).tolist()
    assert np.allclose(np.cov(np.array([got[i].whitened for i in range(60)]).T, bias=True), np.eye(4))
    empty = rows.limit(0)
    assert whitening.whiten(empty, whitening.fit_whitening(empty)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COMMON_GRAM", 3)
    letters = random.Random(5)
    words = {"".join(letters.choices("abé", k=letters.randint(6, 9))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"}
    counts = {word: letters.choice((5, 7, 40, 300, 2000)) for word in sorted(words)} | {"rareword": 4, "short": 900}
    got = spelling.group_variants(spark.createDataFrame([*counts.items(), (None, 50)], "word string, n bigint")).collect()
    kept = {word: n for word, n in counts.items() if len(word) > 5 and n > 4}
    near = {word: [] for word in kept}
    for a, b in combinations(kept, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-kept[other], other), default=None)
        form[word] = best if best and kept[best] >= 5 * kept[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert sum(map(bool, form.values())) > 20
    assert {tuple(row) for row in got} == {
        (word, form[word], root(word), n, len(near[word]), kept.get(form[word])) for word, n in kept.items()
    }


def test_words_of_texts_are_counted(spark):
    docs = spark.createDataFrame([("Éa B-b ÷ b1B",), (None,), ("",)], "text string")
    assert {tuple(row) for row in spelling.count_words(docs).collect()} == {("Éa", 1), ("b", 4), ("÷", 1)}
