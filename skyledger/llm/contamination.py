"""Finding benchmark passages in a training corpus with suffix arrays.

Each batch of documents is a shard. Its words get a suffix array, in which every suffix of the benchmark
is found by binary search. That gives all places where the passage occurs verbatim, and how far each
match goes on. Documents never leave their task, so nothing is shuffled. The benchmark comes in blocks of
bounded size, broadcast one after another, so it may be of any size too.

Only words of the benchmark can match, so stretches of other words are left out of the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import words
from skyledger.llm.batches import ranges, with_arrow_columns

BLOCK_CHARS = 8_000_000
"""Characters of benchmark text that are broadcast at once. A longer single item is a block of its own."""

ADDED = (
    "n_words bigint, hit_spans array<struct<start: bigint, n_words: bigint>>, item_ids array<string>, "
    "longest_start bigint, longest_words bigint"
)


@dataclass
class Passages:
    """A block of benchmark items as numbered words."""

    vocabulary: np.ndarray
    """Sorted word hashes. A word's number is its place here plus one; 0 is any other word."""
    text: np.ndarray
    """Word numbers of all items, each item followed by a 0."""
    starts: np.ndarray
    """Places in ``text`` where a window starts, one for each different window."""
    widths: np.ndarray
    """Words of each window."""
    owners: np.ndarray
    """Items that have the window: ``owners[owner_bounds[i]:owner_bounds[i + 1]]``, as places in ``item_ids``."""
    owner_bounds: np.ndarray
    item_ids: np.ndarray


def prepare(item_ids: list[str], texts: list[str | None], window: int) -> Passages | None:
    """The items' windows of ``window`` words; an item with fewer is one window. None if no item has words."""
    found = words.split_words(pa.array(texts, pa.large_string()), words.NOT_ALPHANUMERIC)
    counts = np.diff(found.bounds)
    if not len(found.hashes):
        return None
    vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
    text = np.insert(numbers + 1, found.bounds[1:], 0)
    text = np.concatenate([text, np.zeros(window, text.dtype)])
    windows: dict[bytes, tuple[int, set[int]]] = {}
    for item in np.flatnonzero(counts):
        width = min(window, int(counts[item]))
        first = int(found.bounds[item]) + int(item)
        for start in range(first, first + int(counts[item]) - width + 1):
            windows.setdefault(text[start : start + width].tobytes(), (start, width, set()))[2].add(int(item))
    starts, widths, owners = zip(*windows.values())
    return Passages(
        vocabulary, text, np.array(starts), np.array(widths), np.concatenate([sorted(o) for o in owners]),
        np.concatenate([[0], np.cumsum([len(o) for o in owners])]), np.array(item_ids, object),
    )


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` in the order of their suffixes, which are compared over ``depth`` words at least.

    Ranks by one word give ranks by two, these by four, and so on.
    """
    rank, step = np.unique(text, return_inverse=True)[1], 1
    while step < depth:
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:] + 1
        distinct, rank = np.unique(rank * (len(text) + 1) + following, return_inverse=True)
        if len(distinct) == len(text):
            break
        step *= 2
    return np.argsort(rank, kind="stable")


def bisect(values: np.ndarray, order: np.ndarray, depth: int, lo, hi, target, after: bool) -> np.ndarray:
    """In each range of the suffix array, the first suffix whose word at ``depth`` is ``target`` or more (or, if
    ``after``, more than it)."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := np.flatnonzero(lo < hi)).size:
        middle = (lo[open_] + hi[open_]) // 2
        word = values[order[middle] + depth]
        low = word <= target[open_] if after else word < target[open_]
        lo[open_[low]] = middle[low] + 1
        hi[open_[~low]] = middle[~low]
    return lo


def search(text: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of the windows in ``text``: the place, the window, and the words that match from there on, at least."""
    longest = int(passages.widths.max())
    order = suffix_array(text, max(longest, int(np.diff(np.flatnonzero(passages.text == 0), prepend=-1).max(initial=longest))))
    values = np.concatenate([text, np.zeros(len(passages.text) + 1, text.dtype)])
    active = np.arange(len(passages.starts))
    lo, hi = np.zeros(len(active), np.int64), np.full(len(active), len(order))
    places, windows, length = [], [], np.zeros(len(text), np.int64)
    depth = 0
    while len(active):
        target = passages.text[passages.starts[active] + depth]
        lo, hi = (bisect(values, order, depth, lo, hi, target, after) for after in (False, True))
        left = (lo < hi) & (target > 0)
        active, lo, hi = active[left], lo[left], hi[left]
        depth += 1
        full = passages.widths[active] <= depth
        found, owner = ranges(lo[full], hi[full])
        length[order[found]] = depth
        now = passages.widths[active[full]][owner] == depth
        places.append(order[found[now]])
        windows.append(active[full][owner[now]])
    places, windows = np.concatenate(places or [[]]).astype(np.int64), np.concatenate(windows or [[]]).astype(np.int64)
    return places, windows, length[places]


def _numbered(texts: pa.Array, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of benchmark words in the texts, each followed by a 0; their words' texts and places in them; all
    texts' numbers of words."""
    shortest = int(passages.widths.min())
    seen = np.zeros(1 << 16, bool)
    seen[passages.vocabulary >> np.uint64(48)] = True
    parts, counts = [(np.zeros(0, np.int64),) * 3], []
    for start, end in words.blocks(texts):
        found = words.split_words(texts.slice(start, end - start), words.NOT_ALPHANUMERIC)
        number = np.zeros(len(found.hashes) + 1, np.int64)
        maybe = np.flatnonzero(seen[found.hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(passages.vocabulary, found.hashes[maybe]), len(passages.vocabulary) - 1)
        number[maybe] = np.where(passages.vocabulary[at] == found.hashes[maybe], at + 1, 0)
        n = np.diff(found.bounds)
        counts.append(n)
        text = np.repeat(np.arange(start, end), n)
        known = number[:-1] > 0
        first = known.copy()
        first[1:] &= ~known[:-1] | (text[1:] != text[:-1])
        begin = np.flatnonzero(first)
        last = known.copy()
        last[:-1] &= ~known[1:] | (text[1:] != text[:-1])
        stop = np.flatnonzero(last) + 1
        long = stop - begin >= shortest
        at, owner = ranges(begin[long], stop[long] + 1)
        ending = at == stop[long][owner]
        at = np.minimum(at, len(text) - 1)
        parts.append((np.where(ending, 0, number[at]), text[at], at - found.bounds[text[at] - start]))
    return *(np.concatenate(x) for x in zip(*parts)), np.concatenate(counts or [np.zeros(0, np.int64)])


def _match(batch: pa.RecordBatch, text_col: str, passages: Passages, again: bool) -> dict[str, pa.Array]:
    """The added columns. With ``again`` the batch has those of earlier blocks, and the new finds join them."""
    text, doc, place, counts = _numbered(batch.column(text_col), passages)
    at = window = length = np.zeros(0, np.int64)
    if len(text):
        at, window, length = search(text, passages)
    doc, place, rows = doc[at], place[at], batch.num_rows
    begin = (doc << 40) + place
    end = begin + passages.widths[window]
    item, owner = ranges(passages.owner_bounds[window], passages.owner_bounds[window + 1])
    pairs = np.unique(doc[owner] * len(passages.item_ids) + passages.owners[item])
    items = {*zip((pairs // len(passages.item_ids)).tolist(), passages.item_ids[pairs % len(passages.item_ids)])}
    if again:
        lists, ids = batch.column("hit_spans"), batch.column("item_ids")
        earlier = (pc.list_parent_indices(lists).to_numpy().astype(np.int64) << 40) + lists.flatten().field(0).to_numpy()
        begin = np.concatenate([begin, earlier])
        end = np.concatenate([end, earlier + lists.flatten().field(1).to_numpy()])
        items |= {*zip(pc.list_parent_indices(ids).to_pylist(), ids.flatten().to_pylist())}
        lengths = batch.column("longest_words").to_numpy()
        found = np.flatnonzero(lengths)
        doc, length = np.concatenate([doc, found]), np.concatenate([length, lengths[found]])
        place = np.concatenate([place, batch.column("longest_start").drop_null().to_numpy()])

    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    first = np.ones(len(begin), bool)
    first[1:] = begin[1:] > reach[:-1]
    last = np.append(first[1:], True)[: len(begin)]
    begin, end = begin[first], reach[last]

    best = np.lexsort((-place, length, doc))
    best = best[np.flatnonzero(np.diff(doc[best], append=-1))]
    longest, start = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    longest[doc[best]], start[doc[best]] = length[best], place[best]

    def lists_of(owner: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)

    spans = [pa.array(begin & ((1 << 40) - 1)), pa.array(end - begin)]
    items = sorted(items)
    return {
        "n_words": pa.array(counts),
        "hit_spans": lists_of(begin >> 40, pa.StructArray.from_arrays(spans, names=["start", "n_words"])),
        "item_ids": lists_of(np.array([x for x, _ in items], np.int64), pa.array([x for _, x in items], pa.string())),
        "longest_start": pa.array(start, mask=longest == 0),
        "longest_words": pa.array(longest),
    }


def _unmatched(texts: pa.Array) -> dict[str, pa.Array]:
    """The added columns where the benchmark has no words."""
    counts = [words.split_words(texts.slice(a, b - a), words.NOT_ALPHANUMERIC).bounds for a, b in words.blocks(texts)]
    none = [pa.nulls(len(texts), pa.int64()), pa.array(np.zeros(len(texts), np.int64))]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))
    return {
        "n_words": pa.array(np.concatenate([np.diff(x) for x in counts] or [np.zeros(0, np.int64)])),
        "hit_spans": pa.array([[]] * len(texts), spans),
        "item_ids": pa.array([[]] * len(texts), pa.list_(pa.string())),
        "longest_start": none[0],
        "longest_words": none[1],
    }


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[str], list[str]]]:
    ids, texts, size = [], [], 0
    rows = benchmark.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    for item, text in rows.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if ids and size + len(text) > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    if ids:
        yield ids, texts


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with the verbatim benchmark passages in each text.

    Words are runs of letters and digits (every non-ASCII character counts as a letter), compared without
    regard to the case of A-Z. A passage is ``window`` consecutive words of an item, or a whole item that has fewer.

    Added columns: ``n_words`` of the text; ``hit_spans``, its stretches of words inside any passage;
    ``item_ids`` of the items found, sorted as strings; ``longest_start`` and ``longest_words`` of the longest
    verbatim match. A NULL or empty text has no words and no match. Items without words, text or id match
    nothing. Repeated rows are judged each on its own.
    """
    again = False
    for ids, texts in _blocks(benchmark, item_col, item_text_col):
        if (passages := prepare(ids, texts, window)) is not None:
            shared = docs.sparkSession.sparkContext.broadcast(passages)
            docs = with_arrow_columns(
                docs, ADDED,
                lambda shared=shared, again=again: lambda batch: _match(batch, text_col, shared.value, again),
            )
            again = True
    return docs if again else with_arrow_columns(docs, ADDED, lambda: lambda batch: _unmatched(batch.column(text_col)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The documents without any benchmark passage, with their own columns only."""
    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"))
    found = find_benchmark_text(packed, benchmark, window, "_text", item_col, item_text_col)
    return found.where(F.size("hit_spans") == 0).select("_row.*")
