"""Operators on single texts, against plain Python. All texts here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import chat, contamination, jobs, lattice, minhash, quality, surrogates, token_files, words

PIECES = ["ab", "cd", "É", "ef", "g1", "H", "zz", " ", "  ", "\n", "\t", "-", ",", "\x00", "\x1f", "\x85", "漢", "<|", "|>", "'s", "́"]


def made_up(rng: random.Random, longest: int) -> str:
    return "".join(rng.choice(PIECES) for _ in range(rng.randrange(longest)))


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_words_and_shingles_match_a_regular_expression():
    rng = random.Random(1)
    texts = [None, "", *(made_up(rng, 60) for _ in range(300))]
    for classes, pattern in ((words.SPACE, r"[^\x20\x09-\x0D]+"), (words.NOT_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        found = words.split_words(pa.array(texts), classes)
        expected = [re.findall(pattern, lower(t or "")) for t in texts]
        assert np.diff(found.bounds).tolist() == [len(x) for x in expected]
        hashes = {}
        for word, number in zip((w for x in expected for w in x), found.hashes.tolist()):
            assert hashes.setdefault(word, number) == number
        assert len(set(hashes.values())) == len(hashes)
        sets = words.shingle_sets(found, 3)
        assert np.diff(sets.bounds).tolist() == [len({tuple(x[i : i + 3]) for i in range(max(1, len(x) - 2))} if x else ()) for x in expected]


def test_names_are_replaced_wherever_the_text_has_them():
    text = "Smith rang. Mr Smith came, and SMITH's friend Anna Jones knows Smithson. Anna left; a smith stayed."
    stand_ins = {"smith": "vinrosba", "jones": "kulamer", "Anna": "Emma"}
    assert surrogates.replace(text, lambda kind, value: stand_ins[value]) == (
        "Vinrosba rang. Mr Vinrosba came, and VINROSBA's friend Emma Kulamer knows Smithson. Emma left; a smith stayed.", 6
    )


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_signatures_rule_out_no_more_links_than_the_bands_miss(similarity):
    n = minhash.BANDS * minhash.BAND_ROWS
    least = math.ceil(n * (similarity - minhash.LIKELY))
    ruled_out = sum(math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(least))
    assert ruled_out < (1 - similarity**minhash.BAND_ROWS) ** minhash.BANDS


def test_control_strings_in_capitals_are_plain_text():
    path = jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    texts = ["Some <|ENDOFTEXT|> Words", "Some <|endoftext|> Words", "x<|EndOfText|>"]
    assert token_files.WordEncoder(path).encode(texts) == token_files.TextEncoder(path).encode(texts)


def test_likely_pairs_are_reported_in_their_first_common_bucket():
    """The two signatures agree in the bytes that are kept, but the texts don't share the first band's bucket."""
    shared = list(range(2, minhash.BANDS + 1))
    sketch = bytes(minhash.BANDS * minhash.BAND_ROWS)
    found = []
    for band, key in enumerate(shared, 1):
        rows = [
            {"rep": rep, "_group": rep, "_block": 0, "_low_block": 0, "_high_block": 0, "_band": band, "_key": key,
             "_bands": [first, *shared], "_sketch": sketch}
            for rep, first in ((5, 100), (6, 101))
        ]
        pairs = minhash._likely(pa.Table.from_pylist(rows), 0.7)
        found += [(rows[i]["rep"], rows[j]["rep"]) for i, others in pairs for j in others]
    assert found == [(5, 6)]


@pytest.mark.parametrize("window", [1, 2, 4])
def test_passages_match_a_brute_force_search(window):
    rng = random.Random(window)
    for _ in range(60):
        say = lambda n: " ".join(rng.choice(["a", "b", "É", "c1"]) for _ in range(rng.randrange(n)))
        items = {str(i): say(8) for i in range(4)}
        texts = [None, "", *(say(30) for _ in range(8))]
        passages = {}
        for item, text in items.items():
            own = lower(text).split()
            width = min(window, len(own))
            for i in range(len(own) - width + 1 if own else 0):
                passages.setdefault(tuple(own[i : i + width]), set()).add(item)
        batch, again = pa.record_batch({"text": pa.array(texts, pa.string())}), False
        for part in (["0", "1"], ["2", "3"]):
            prepared = contamination.prepare(part, [items[i] for i in part], window)
            if prepared is not None:
                columns = contamination._match(batch, "text", prepared, again)
                batch, again = pa.record_batch({"text": batch.column("text"), **columns}), True
        for text, row in zip(texts, batch.to_pylist() if again else []):
            own, hit, found = lower(text or "").split(), set(), set()
            for passage, owners in passages.items():
                for i in range(len(own) - len(passage) + 1):
                    if tuple(own[i : i + len(passage)]) == passage:
                        hit |= {*range(i, i + len(passage))}
                        found |= owners
            assert {i for s in row["hit_spans"] for i in range(s["start"], s["start"] + s["n_words"])} == hit
            assert row["item_ids"] == sorted(found) and row["n_words"] == len(own)


def test_longest_match_goes_beyond_the_window():
    passages = contamination.prepare(["x"], ["one two three four five six"], 3)
    batch = pa.record_batch({"text": pa.array(["zero two three four five none", "one two"])})
    found = contamination._match(batch, "text", passages, False)
    assert found["longest_start"].to_pylist() == [1, None] and found["longest_words"].to_pylist() == [4, 0]


def test_chats_read_back_exactly():
    tokenizer = chat.chat_tokenizer(jobs.tokenizer_path(jobs.CHAT_TOKENIZER))
    rng = random.Random(5)
    for _ in range(500):
        roles = [rng.choice(["user", "assistant", made_up(rng, 3)]) for _ in range(rng.randrange(1, 5))]
        texts = [made_up(rng, 9) + rng.choice(["", "<|end|>", "</s>[INST] ok [/INST]", "<"]) for _ in roles]
        text, spans = chat.render(roles, texts, "assistant")
        encoded = tokenizer.encode(text, add_special_tokens=False)
        places = np.array(encoded.offsets).reshape(-1, 2)
        mask = chat.inside(places[:, 0], places[:, 1], spans)
        assert chat.parse_chat(text) == list(zip(roles, texts))
        assert chat.masked_text(text, mask, places[:, 0], places[:, 1]) == "".join(t for r, t in zip(roles, texts) if r == "assistant")


def test_words_encode_as_in_the_whole_text():
    path = jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    rng = random.Random(6)
    texts = [made_up(rng, 40) + rng.choice(["", " <|endoftext|> İ ΑΣ don't"]) for _ in range(2000)]
    assert token_files.WordEncoder(path).encode(texts) == token_files.TextEncoder(path).encode(texts)


def test_surrogates_keep_kind_format_and_identity():
    choose = lambda kind, value: surrogates.surrogate(b"key", kind, value)
    text = "Mrs Smith (ann.1@mail.example.com, +1 (017) 555-7713) paid with 4111 1111 1111 1111 from 97.51.17.173."
    out, n = surrogates.replace(text, choose)
    assert n == 5 and "Smith" not in out and "ann.1" not in out and "97.51.17.173" not in out
    assert re.fullmatch(r"Mrs [A-Z][a-z]+ \([a-z]{3}\.\d@[a-z]{4}\.[a-z]{7}\.com, \+\d \(\d{3}\) \d{3}-\d{4}\) paid with( \d{4}){4} from [\d.]+\.", out)
    assert surrogates._luhn(re.sub(r"\D", "", out[out.index("with") : out.index("from")])) == 0
    again, _ = surrogates.replace("ANN.1@MAIL.EXAMPLE.COM 4111111111111111", choose)
    assert again.split()[0].lower() in out and again.split()[1] == re.sub(r"\D", "", out[out.index("with") : out.index("from")])
    anna, _ = surrogates.replace("Anna Smith met Госпожа Иванова", choose)
    assert anna.split()[0] in surrogates.GIVEN_NAMES["latin", "female"] and anna.split()[0] != "Anna"
    assert anna.split()[1] == out.split()[1] and re.fullmatch("[А-Я][а-я]+", anna.split()[-1])
    for clean in ("Licensed under CC BY-NC 4.0.", "version 2.0.1 of 2024", ""):
        assert surrogates.replace(clean, choose) == (clean, 0)


@pytest.mark.parametrize(("text", "kept"), [
    ("Mr McDonald", "Mr"), ("Mr Smith-Jones", "Mr"), ("Anna Maria Smith", ""), ("Mrs O'Brien", "Mrs"), ("Mr SMITH", "Mr"), ("Dr Miller", "Dr"),
    ("+14155552671", ""), ("01 23 45 67 89", ""), ("Mr Παπαδόπουλος", "Mr"), ("é.b@c.example.com", ""),
])
def test_whole_names_and_numbers_are_replaced(text, kept):
    """All of these people and numbers are made up."""
    out, n = surrogates.replace(text, lambda kind, value: surrogates.surrogate(b"key", kind, value))
    assert n and not set(re.findall(r"\w{3,}", text)) & set(re.findall(r"\w{3,}", out)) - {"Mrs", "com"} and out.startswith(kept)
    assert ("Π" not in text) or re.fullmatch("Mr [Α-Ωα-ως]+", out)
    assert surrogates.replace("Mr Smith's car", lambda *_: "x")[0] == "Mr X's car"


def test_short_formats_have_surrogates_for_every_value():
    letters = "abcdefghijklmnopqrstuvwxyz"
    addresses = [f"{a}@{b}.com" for a in letters for b in letters]
    made = [surrogates.surrogate(b"key", "email", address) for address in addresses]
    assert sorted(made) == addresses and all(a != b for a, b in zip(addresses, made))
    cards = [f"4{i:012d}" for i in range(500)]
    made = [surrogates.surrogate(b"key", "card", card) for card in cards]
    assert len({*made}) == 500 and [*map(surrogates._luhn, made)] == [*map(surrogates._luhn, cards)]


def test_longest_match_in_the_first_item():
    passages = contamination.prepare(["1", "2"], ["a b a b a b a b a c", "x y"], 2)
    batch = pa.RecordBatch.from_pydict({"text": ["z a b a b a b a b a c z"]})
    assert contamination._match(batch, "text", passages, False)["longest_words"].to_pylist() == [10]


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 8))
    nearest = lattice.nearest_points(x)
    assert ((2 * nearest) % 1 == 0).all() and (nearest.sum(1) % 2 == 0).all()
    distance = ((x - nearest) ** 2).sum(1)
    around = ((x[:, None] - nearest[:, None] - lattice.NEIGHBOURS) ** 2).sum(2)
    assert len(lattice.NEIGHBOURS) == 240 and (around >= distance[:, None] - 1e-9).all()


def test_quality_from_positive_and_unlabelled_features():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 1, (900, 5)), rng.normal(-1.5, 1, (300, 5))
    model = quality.fit(good[:400], np.vstack([good[400:800], bad[:130]]), 0.75)
    assert (model.score(good[800:]) >= 0.5).mean() > 0.95 and (model.score(bad[130:]) < 0.5).mean() > 0.9
    assert quality.fit(good[:0], bad, 0.75).score(bad[:2]).tolist() == pytest.approx([0.75, 0.75])
    assert quality.text_features(pa.array([None, "", "a A 1"])).shape[0] == 3
