"""Byte-level BPE: texts to token ids and back, by DuckDB queries over the rows of each batch.

A text is cut into pieces by the tokenizer's pattern, and each distinct piece is encoded once. A recursive query keeps one row
for each token of a piece, starting from its bytes. In each step, neighbouring tokens are joined with the table of merges, and
every piece contracts the pair of the lowest rank, from left to right. All places of that pair go in one step: a merge never
makes a pair of a lower rank possible, so contracting them one by one would give the same tokens.
"""

from __future__ import annotations

import base64
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from skyledger.llm import words
from skyledger.llm.batches import with_arrow_columns

BLOCK_BYTES = 1 << 20
"""Text bytes that one query encodes or decodes; a longer single text is one block."""
CACHED_PIECES = 200_000
"""Distinct pieces whose ids a Python process remembers; beyond that it keeps those of the current texts."""

CONTRACT = """
WITH RECURSIVE state(word, place, token, done) {keyed} AS (
    SELECT word, place, token, false FROM bytes
    UNION ALL (
        WITH neighbours AS (
            SELECT
                word, place, token, lead(place) OVER places AS next_place,
                CASE WHEN lead(word) OVER places = word THEN lead(token) OVER places END AS next_token
            FROM state WHERE NOT done WINDOW places AS (ORDER BY place)
        ),
        pairs AS MATERIALIZED (
            SELECT word, place, next_place, token, merged, token = next_token AS twins
            FROM neighbours LEFT JOIN merges ON token = first_token AND next_token = second_token
        ),
        lowest AS MATERIALIZED (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
        found AS MATERIALIZED (
            SELECT place, next_place, merged, twins FROM pairs JOIN lowest USING (word, merged)
        ),
        -- Pairs of one token twice overlap in a run of that token: every second pair stays.
        run_starts AS (
            SELECT place, lag(next_place) OVER (ORDER BY place) IS DISTINCT FROM place AS starts FROM found WHERE twins
        ),
        runs AS (SELECT place, count(*) FILTER (starts) OVER (ORDER BY place) AS run FROM run_starts),
        numbered AS (SELECT place, row_number() OVER (PARTITION BY run ORDER BY place) AS number FROM runs),
        contracted AS MATERIALIZED (
            SELECT place, next_place, merged FROM found
            ANTI JOIN (SELECT place FROM numbered WHERE number % 2 = 0) USING (place)
        ),
        changed AS (SELECT place, merged FROM contracted UNION ALL SELECT next_place, -1 FROM contracted)
        SELECT word, place, coalesce(changed.merged, token), lowest.merged IS NULL
        FROM pairs JOIN lowest USING (word) LEFT JOIN changed USING (place)
        WHERE changed.merged IS DISTINCT FROM -1
    )
)
SELECT word, token FROM state WHERE done ORDER BY place
"""
"""Tokens of each word in order, from its bytes. A word whose tokens have no merge left is done. ``keyed`` may say that the steps
replace each other's rows instead of piling up."""
LONG_PIECE = 256
"""Bytes from which on a piece takes so many steps that their rows must not pile up."""

JOIN_BYTES = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes FROM tokens JOIN vocabulary USING (token) ORDER BY place) GROUP BY text
"""
"""Bytes of each text's tokens. One thread reads the rows in order, which spares sorting each text by itself."""


def _ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: lines of a token in base64 and its rank, which is its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class _Tables:
    """A DuckDB database of one table, that queries join with the rows they are given."""

    def __init__(self, name: str, columns: dict):
        self.duck = duckdb.connect(config={"threads": 1})
        self.duck.register("given", pa.table(columns))
        self.duck.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.duck.unregister("given")

    def query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self.duck.register(name, pa.table(columns))
        result = self.duck.sql(sql).to_arrow_table()
        self.duck.unregister(name)
        return result


class Encoder:
    """Turns texts into ids. ``pattern`` cuts a text into the pieces that are encoded one by one."""

    def __init__(self, path: str, pattern: str):
        ranks = _ranks(path)
        self.tokens = {token: np.uint32(rank).tobytes() for token, rank in ranks.items()}
        self.known: dict[bytes, bytes] = {}
        self.pattern = regex.compile(pattern)
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merges = np.array([
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        ], np.int32).reshape(-1, 3)
        names = ("first_token", "second_token", "merged")
        self.tables = _Tables("merges", {name: merges[:, i].copy() for i, name in enumerate(names)})

    def _learn(self, pieces: list[str]) -> None:
        data = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        joined = np.frombuffer(b"".join(data), np.uint8)
        keyed = "USING KEY (place)" if sizes.max() >= LONG_PIECE else ""
        found = self.tables.query(CONTRACT.format(keyed=keyed), "bytes", {
            "word": np.repeat(np.arange(len(data), dtype=np.int32), sizes), "place": np.arange(len(joined), dtype=np.int32),
            "token": self.of_byte[joined],
        })
        ids = found["token"].to_numpy().astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(data)))
        start = 0
        for piece, end in zip(data, ends.tolist()):
            self.known[piece] = ids[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        pieces = [self.pattern.findall(text) for text in texts]
        ids, new = {}, []
        for piece in set().union(*pieces):
            data = piece.encode()
            found = self.tokens.get(data) or self.known.get(data)
            if found is None:
                new.append(piece)
            else:
                ids[piece] = found
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = {piece.encode(): found for piece, found in ids.items()}
        if new:
            self._learn(new)
            ids |= {piece: self.known[piece.encode()] for piece in new}
        return [b"".join(map(ids.__getitem__, text)) for text in pieces]


class Decoder:
    """Turns ids into the bytes that they stand for. An id outside the vocabulary stands for nothing."""

    def __init__(self, path: str):
        ranks = _ranks(path)
        # One character for each byte, since DuckDB joins strings in order but not bytes.
        columns = {"token": list(ranks.values()), "bytes": [token.decode("latin-1") for token in ranks]}
        self.tables = _Tables("vocabulary", columns)

    def decode(self, ids: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        found = self.tables.query(JOIN_BYTES, "tokens", {
            "text": np.repeat(np.arange(len(ids), dtype=np.int32), sizes), "place": np.arange(len(tokens), dtype=np.int32), "token": tokens,
        })
        texts = dict(zip(found["text"].to_pylist(), found["bytes"].to_pylist()))
        return [texts.get(i, "").encode("latin-1") for i in range(len(ids))]


@cache
def _encoder(path: str, pattern: str) -> Encoder:
    """One encoder per Python process, so that tasks of the same process share the pieces it remembers."""
    return Encoder(path, pattern)


@cache
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def _in_blocks(column: pa.Array, function) -> pa.Array:
    out = []
    for start, end in words.blocks(column, BLOCK_BYTES, len(column)):
        out += function(column.slice(start, end - start).to_pylist())
    return pa.array(out, pa.binary())


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of every whole text in the binary column ``ids_col``, as little-endian unsigned 32-bit integers.

    Control strings in a text are ordinary text. A NULL or empty text has no ids. Rows stay as they are otherwise, repeated ones
    and those with NULL in other columns included; a column that is already called ``ids_col`` is replaced.
    """

    def encode():
        encoder = _encoder(ranks_path, pattern)
        return lambda batch: {ids_col: _in_blocks(batch.column(text_col).fill_null(""), encoder.encode)}

    return with_arrow_columns(docs, f"`{ids_col}` binary", encode)


def decode_ids(rows: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``rows`` with the text that the ids in ``ids_col`` stand for, as UTF-8 bytes in ``bytes_col``. NULL has no bytes."""

    def decode():
        decoder = _decoder(ranks_path)
        return lambda batch: {bytes_col: _in_blocks(batch.column(ids_col).fill_null(b""), decoder.decode)}

    return with_arrow_columns(rows, f"`{bytes_col}` binary", decode)
