"""Replacing personal data by surrogates.

Every entity gets a made-up one of the same kind, derived from it with a secret key: digits become digits and letters
letters, in the same script and case, and a name keeps its gender. The same entity always gets the same surrogate, however
it is written, so texts still say who is who. Addresses, numbers and secrets are permuted among all values of their format, which
keeps them distinct and never leaves one as it was. For surnames a check over the whole corpus finds those whose surrogates coincide
with each other or with a real surname; all but one of them draw again until every surrogate is distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import with_arrow_columns
from skyledger.llm.groups import saved

TITLES = {
    "Mr": "male", "Mister": "male", "Monsieur": "male", "Herr": "male", "Señor": "male", "Господин": "male",
    "Mrs": "female", "Ms": "female", "Miss": "female", "Madame": "female", "Mme": "female", "Frau": "female",
    "Señora": "female", "Госпожа": "female", "Dr": "any", "Prof": "any",
}
"""Forms of address, which give a name away and mostly its gender."""
GIVEN_NAMES = {
    ("latin", "female"): "Alice Anna Carmen Claire Elena Emma Hannah Julia Laura Lucy Maria Marie Nina Olivia Sarah Sophie".split(),
    ("latin", "male"): "Adam Carlos Daniel David Felix Hugo Jacob James John Louis Lucas Martin Michael Oscar Paul Peter".split(),
    ("cyrillic", "female"): "Анна Вера Елена Ирина Мария Наталья Ольга Татьяна".split(),
    ("cyrillic", "male"): "Алексей Андрей Борис Дмитрий Иван Максим Павел Сергей".split(),
}
"""Common given names, by script and gender. Each stands in for another of its list."""
SYLLABLES = {
    "latin": "ba de fi go ku la mer nor pin ros sel tam vin wes".split(),
    "cyrillic": "ба де ви го ку ла мер нор пин рос сел там".split(),
    "greek": "βα δε φι γο κου λα μερ νορ πιν ρος σελ ταμ".split(),
}
"""Parts that surnames are made up of."""

_GENDER = {name: (script, gender) for (script, gender), names in GIVEN_NAMES.items() for name in names}
_CAPITAL = r"[^\W\d_a-zа-яα-ω]"
_NAME = rf"{_CAPITAL}(?:[^\W\d_]|['’-](?={_CAPITAL}))+"
_GIVEN = "|".join(_GENDER)
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}"),
    "secret": re.compile(r"(?<!\w)(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?!\w)"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"),
    "card": re.compile(r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)"),
    "phone": re.compile(
        r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|\+\d{8,15}|0\d(?:[ .-]\d\d){4})(?!\w)"
    ),
    "name": re.compile(rf"(?<!\w)(?:(?:{'|'.join(TITLES)})\.? (?P<given>(?:(?:{_GIVEN}) )*)|(?P<first>(?:(?:{_GIVEN}) )+))(?P<last>{_NAME})"),
}
"""What each kind of entity looks like, in order of precedence. A secret is a key or token in hexadecimal digits."""
_DIGIT = re.compile(r"\d")
_WORD = re.compile(rf"(?<!\w)[^\W\d_](?:[^\W\d_]|['’-](?={_CAPITAL}))*(?!\w)")


@dataclass(frozen=True)
class Mention:
    start: int
    end: int
    kind: str
    value: str
    """The entity however it is written: digits alone, or small letters."""


def mentions(text: str) -> list[Mention]:
    """Entities in a text, in order and apart from each other. A name found once is one wherever else the text has it."""
    with_digits = _DIGIT.search(text) is not None
    likely = {"email": "@" in text, "name": any(name in text for name in (*TITLES, *_GENDER))}
    found: list[Mention] = []
    free = text
    for kind, pattern in PATTERNS.items():
        if not likely.get(kind, with_digits):
            continue
        new = []
        for match in pattern.finditer(free):
            if kind == "name":
                start = match.start("first" if match["first"] else "given")
                for name in (match["first"] or match["given"]).split():
                    new.append(Mention(start, start + len(name), "given", name))
                    start += len(name) + 1
                new.append(Mention(*match.span("last"), "surname", match["last"].lower()))
            else:
                value = re.sub(r"\D", "", match[0]) if kind in ("card", "phone") else match[0].lower()
                new.append(Mention(*match.span(), kind, value))
        for mention in new:
            free = free[: mention.start] + "\x00" * (mention.end - mention.start) + free[mention.end :]
        found += new
    names = {}
    for m in found:
        if m.kind in ("given", "surname"):
            for written in (text[m.start : m.end], text[m.start : m.end].upper()):
                names.setdefault(written, m)
    if names:
        again = (match for match in _WORD.finditer(free) if match[0] in names)
        found += [Mention(*match.span(), names[match[0]].kind, names[match[0]].value) for match in again]
    return sorted(found, key=lambda m: m.start)


def _draws(key: bytes, *what: object) -> Iterator[int]:
    """An endless row of numbers that only the key's owner can tell."""
    block = 0
    while True:
        digest = hmac.new(key, repr((*what, block)).encode(), hashlib.sha256).digest()
        for i in range(0, len(digest), 4):
            yield int.from_bytes(digest[i : i + 4])
        block += 1


def _luhn(digits: str) -> int:
    """The check sum of a card number; 0 in a valid one."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def _permuted(number: int, size: int, key: bytes, back: bool = False) -> int:
    """The place of ``number`` in a keyed permutation of ``range(size)``; with ``back``, the number at that place.

    Four rounds of a Feistel network permute the next power of four, and are repeated while they lead out of the range.
    """
    half = (size.bit_length() + 1) // 2
    while True:
        left, right = number >> half, number & ((1 << half) - 1)
        for step in (3, 2, 1, 0) if back else (0, 1, 2, 3):
            shown = left if back else right
            mask = hashlib.shake_256(key + bytes([step]) + shown.to_bytes(half // 8 + 1)).digest(half // 8 + 1)
            mixed = (right if back else left) ^ int.from_bytes(mask) & ((1 << half) - 1)
            left, right = (mixed, left) if back else (right, mixed)
        number = left << half | right
        if number < size:
            return number


def _another(key: bytes, kind: str, digits: list[int], sizes: list[int]) -> list[int]:
    """Other digits for a number whose places have these ``sizes``: its neighbour in a keyed order of all such numbers. So no two
    numbers get the same digits, and none keeps its own."""
    number, size = 0, 1
    for digit, places in zip(digits, sizes):
        number, size = number * places + digit, size * places
    if size == 1:
        return digits
    key = hmac.new(key, repr((kind, sizes)).encode(), hashlib.sha256).digest()
    number = _permuted((_permuted(number, size, key) + 1) % size, size, key, back=True)
    out = []
    for places in reversed(sizes):
        number, digit = divmod(number, places)
        out.append(digit)
    return out[::-1]


def _alphabet(character: str, kind: str) -> str:
    """Characters that may stand for this one: its like in ASCII, or the letters around it in other scripts."""
    if character in "0123456789":
        return "0123456789"
    if "a" <= character <= "z":
        return "abcdef" if kind == "secret" else "abcdefghijklmnopqrstuvwxyz"
    block = ord(character) & ~31
    return "".join(map(chr, range(block, block + 32))) if character.isalpha() else character


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The made-up entity for ``value``. For a surname each ``attempt`` gives another one."""
    draws = _draws(key, kind, value, attempt)
    if kind == "given":
        names = GIVEN_NAMES[_GENDER[value]]
        shift = 1 + next(_draws(key, kind)) % (len(names) - 1)
        return names[(names.index(value) + shift) % len(names)]
    if kind == "surname":
        parts = SYLLABLES["cyrillic" if re.search("[а-яё]", value) else "greek" if re.search("[α-ω]", value) else "latin"]
        return "".join(parts[next(draws) % len(parts)] for _ in range(3 + attempt // 4))
    if kind == "ip":
        return ".".join(map(str, _another(key, kind, [int(part) for part in value.split(".")], [256] * 4)))
    kept = value.rindex(".") if kind == "email" else len(value) - (kind == "card")
    alphabets = [_alphabet(c, kind) for c in value[:kept]]
    places = _another(key, kind, [a.index(c) for a, c in zip(alphabets, value)], [len(a) for a in alphabets])
    out = "".join(a[place] for a, place in zip(alphabets, places))
    if kind == "card":  # The last digit keeps the check sum, so a valid number stays valid.
        return next(x for d in range(10) if _luhn(x := out + str(d)) == _luhn(value))
    return out + value[kept:]


def written_like(mention: str, kind: str, value: str) -> str:
    """``value`` in the mention's format: its separators between the digits, its capitals."""
    if kind in ("card", "phone"):
        digits = iter(value)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    if mention.isupper():
        return value.upper()
    return value.capitalize() if kind == "surname" else value


def replace(text: str, choose: Callable[[str, str], str]) -> tuple[str, int]:
    """The text with surrogates, and the number of places changed. ``choose`` gives the surrogate of a kind and value."""
    parts, at, found = [], 0, mentions(text)
    for m in found:
        parts += [text[at : m.start], written_like(text[m.start : m.end], m.kind, choose(m.kind, m.value))]
        at = m.end
    return "".join([*parts, text[at:]]), len(found)


def _redraws(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` of surnames that have to draw again so that all surrogates differ."""
    def draw(rows: DataFrame, attempt: int) -> DataFrame:
        def run():
            return lambda batch: {"made": pa.array(
                [surrogate(key, k, v, attempt) for k, v in zip(*(batch.column(c).to_pylist() for c in ("kind", "value")))], pa.string()
            )}
        return with_arrow_columns(rows, "made string", run).withColumn("attempt", F.lit(attempt))

    taken = entities.select("kind", F.col("value").alias("made"))
    waiting, attempt, settled = entities, 0, None
    while True:
        drawn = saved(draw(waiting, attempt), "surrogates")
        first = drawn.groupBy("kind", "made").agg(F.min("value").alias("value")).join(taken, ["kind", "made"], "left_anti")
        good = saved(drawn.join(first, ["kind", "made", "value"], "left_semi"), "surrogates")
        settled = good if settled is None else settled.union(good)
        waiting = saved(drawn.join(good, ["kind", "value"], "left_anti").select("kind", "value"), "surrogates")
        if waiting.isEmpty():
            return settled.where("attempt > 0").select("kind", "value", "attempt")
        taken, attempt = taken.union(good.select("kind", "made")), attempt + 1


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates for the personal data in its texts, and ``n_replaced``, the number of places changed.

    Finds e-mail addresses, IP addresses, card and phone numbers, secret tokens, and names after a form of address or a common given name,
    which are then replaced in the rest of their text too.
    The same key gives the same surrogates, except where a larger corpus makes some surnames draw again. A NULL text stays NULL, an
    empty one empty, and repeated rows change alike. A column that is already called ``n_replaced`` is replaced.
    """
    def find():
        def of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            found = [
                sorted({(m.kind, m.value) for m in mentions(t) if m.kind == "surname"}) if t else [] for t in batch.column("_text").to_pylist()
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
            return {"_found": pa.array([[{"kind": k, "value": v} for k, v in row] for row in found], kind)}
        return of

    # What a text holds depends on the text alone, so its hash leads back to it. Texts with the same hash share their redraws.
    text_hash = F.xxhash64(text_col)
    texts = docs.select(text_hash.alias("_hash"), F.col(text_col).alias("_text"))
    found = with_arrow_columns(texts, "_found array<struct<kind: string, value: string>>", find).drop("_text")
    found = saved(found.select("_hash", F.explode("_found").alias("_entity")).select("_hash", "_entity.*"), "entities")
    again = saved(_redraws(found.select("kind", "value").distinct(), key), "redraws")
    entity = F.concat_ws(" ", "kind", "value")
    per_text = saved(
        found.join(again, ["kind", "value"]).groupBy("_hash").agg(
            F.map_from_entries(F.collect_set(F.struct(entity.alias("entity"), "attempt"))).alias("_attempts")
        ),
        "redraws",
    )

    def change():
        def of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            out = []
            for text, attempts in zip(batch.column(text_col), batch.column("_attempts")):
                attempts, text = dict(attempts.as_py() or []), text.as_py()
                choose = lambda kind, value: surrogate(key, kind, value, attempts.get(f"{kind} {value}", 0))
                out.append(replace(text, choose) if text else (text, 0))
            return {text_col: pa.array([t for t, _ in out], pa.string()), "n_replaced": pa.array([n for _, n in out], pa.int64())}
        return of

    # Other columns travel packed, so that their names can't clash.
    others = [c for c in docs.columns if c.lower() not in (text_col.lower(), "n_replaced")]
    packed = docs.select(F.col(text_col), text_hash.alias("_hash"), F.struct(F.lit(0), *others).alias("_row"))
    rows = with_arrow_columns(packed.join(per_text, "_hash", "left"), f"`{text_col}` string, n_replaced bigint", change)
    unpacked = {c: F.col("_row").getField(c).alias(c) for c in others}
    return rows.select(*(unpacked.get(c, F.col(text_col)) for c in docs.columns if c.lower() != "n_replaced"), "n_replaced")
