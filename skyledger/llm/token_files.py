"""Token ids of a corpus as ORC files.

The files hold the documents in ascending order of their id, one after another. ORC packs the ids by runs in stripes,
which readers take in parallel. Row indexes and Bloom filters on the document id let a lookup skip all other stripes.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm import words
from skyledger.llm.batches import with_arrow_columns

CACHED_WORDS = 1_200_000
"""Distinct words whose ids a Python process remembers; beyond that it starts anew."""
CLOSING = ".,;:!?"
"""Punctuation that is cut off a word before it is looked up."""
_GROUP = 200
_MARK = b"|"
_SMALL = "abcdefghijklmnopqrstuvwxyz"
_LETTERS = _SMALL + "".join(letter for letter in map(chr, range(0xDF, 0x100)) if letter.isalpha())


class WordEncoder:
    """Encodes texts piece by piece for tokenizers that drop white space, so that each distinct word is encoded once.

    The result is that of encoding the whole text: no token, normalisation or merge reaches across a space. Where the
    tokenizer takes no notice of case, words that differ in the case of A-Z are one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        small, large, mark = self._ids([_SMALL, _SMALL.upper(), _MARK.decode()])
        self.ignores_case = np.array_equal(small, large)
        self.mark = mark[0] if len(mark) == 1 else None
        # Words of letters can go to the model itself, written in its own characters, if what comes before it leaves them whole.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: []
        pieces = lambda text: [piece for piece, _ in split(text)]
        own = {letter: "".join(pieces(letter)) for letter in _LETTERS}
        takes_letters = pieces(_LETTERS) == ["".join(own.values())]
        self.in_own_characters = str.maketrans(own) if takes_letters else {}
        takes_letters = takes_letters and np.array_equal(self._ids([_LETTERS])[0], self._of_letters(_LETTERS))
        self.letters = _LETTERS if takes_letters else ""
        self.closing = {
            mark.encode(): self._ids([mark])[0].tobytes() for mark in CLOSING
            if takes_letters and pieces("a" + mark) == [own["a"], mark] and pieces("1" + mark) == ["1", mark]
        }
        self.controls = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _of_letters(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.in_own_characters))]

    def _learn(self, new: set[bytes]) -> None:
        """Encode words: without the punctuation that closes them, and those of small letters by the model alone."""
        closed = [word for word in new if word[-1:] in self.closing and word[-2:-1].isalnum()]
        rest = set()
        for word in new.difference(closed) | {word[:-1] for word in closed}.difference(self.known):
            text = word.decode()
            if self.letters and not text.strip(self.letters):
                self.known[word] = array("I", self._of_letters(text)).tobytes()
            else:
                rest.add(word)
        self._learn_joined(rest)
        for word in closed:
            self.known[word] = self.known[word[:-1]] + self.closing[word[-1:]]

    def _learn_joined(self, new: set[bytes]) -> None:
        """Encode words many at a time, with a mark between them whose id shows where each word's ids end."""
        alone = [word for word in new if self.mark is None or _MARK in word]
        for word, ids in zip(alone, self._ids([word.decode() for word in alone])):
            self.known[word] = ids.tobytes()
        rest = list(new.difference(alone))
        groups = [rest[i : i + _GROUP] for i in range(0, len(rest), _GROUP)]
        between = b" " + _MARK + b" "
        for group, ids in zip(groups, self._ids([between.join(group).decode() for group in groups])):
            data, start = ids.tobytes(), 0
            for word, end in zip(group, [*np.flatnonzero(ids == self.mark).tolist(), len(ids)], strict=True):
                self.known[word] = data[4 * start : 4 * end]
                start = end + 1

    def _words(self, text: str) -> list[bytes]:
        data = text.encode()
        # Some letters join with an accent after them (U+0300 to U+037F, first bytes CC and CD) in one case only.
        if self.ignores_case and b"\xcc" not in data and b"\xcd" not in data:
            small = data.lower()
            # A control string counts in its own case only.
            if not any(control in small for control in self.controls):
                data = small
        return data.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        pieces = [self._words(text) for text in texts]
        words_here = set().union(*pieces)
        new = words_here.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = words_here
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, text)) for text in pieces]


class TextEncoder:
    """Encodes whole texts, for tokenizers to which white space matters."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]


_ENCODERS: dict[tuple[type, str], WordEncoder | TextEncoder] = {}


def _encoder(kind: type, path: str) -> WordEncoder | TextEncoder:
    """One encoder per Python process, so that tasks of the same process share what it remembers."""
    if (kind, path) not in _ENCODERS:
        _ENCODERS[kind, path] = kind(path)
    return _ENCODERS[kind, path]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, drops_space: bool,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ORC files in a new folder ``path``.

    Set ``drops_space`` for a tokenizer whose tokens hold no white space; it is then much faster. A NULL or
    empty text is the end id alone. Repeated ids stand next to each other, ordered by text; NULL ids come first.
    """
    kind = WordEncoder if drops_space else TextEncoder
    ordered = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )

    def encode():
        encoder, written = _encoder(kind, tokenizer_path), 0
        end = np.uint32(end_id).tobytes()

        def of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            nonlocal written
            texts, ids = batch.column("text"), []
            for start, stop in words.blocks(texts):
                ids += [x + end for x in encoder.encode(texts.slice(start, stop - start).to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            offset = written + bounds[:-1]
            written += int(bounds[-1])
            return {
                "part_offset": pa.array(offset), "n_tokens": pa.array(sizes),
                "input_ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), flat),
            }

        return of

    encoded = with_arrow_columns(ordered, "part_offset bigint, n_tokens bigint, input_ids array<int>", encode)
    (
        encoded.drop("text").write.option("orc.compress", "ZSTD").option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true").orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``input_ids``.

    A filter on ``doc_id`` reads the stripes that may hold it.
    """
    rows = spark.read.schema(
        "doc_id bigint, part int, part_offset bigint, n_tokens bigint, input_ids array<int>"
    ).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    parts = parts.select("part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("_before") + F.col("part_offset")).alias("start"), "n_tokens", "input_ids"
    )
