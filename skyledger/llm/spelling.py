"""Spelling variants: words of a corpus that differ by one letter from a much more frequent one.

Candidates come from an index of variable-length grams. A gram starts at every letter of a word and is extended while many words
have it, so that few lists are long. The dictionary of common grams decides, and it is pruned to the most frequent ones. An edit
changes only the grams that read the edited place, and each word knows the largest number of them. Two words that are one edit
apart thus share a gram among the rarest of each, as many as that number and one more. Only these lists are merged, and the words
themselves decide. The dictionary affects the length of the lists, never the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import words
from skyledger.llm.groups import saved

LETTERS = "[a-zÀ-ÿ]+"
"""Runs of these are words, after lower-casing A-Z."""
COMMON_GRAM = 30
"""Grams that more words have are common."""
DICTIONARY_GRAMS = 300_000
"""Common grams that the dictionary keeps, at most: the most frequent ones."""
_COUNTED_WORDS = 500_000
"""Distinct words that a task counts before it passes the counts on."""


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts. A-Z are lower-cased; NULL has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, found = re.compile(LETTERS).findall, Counter()

        def passed_on() -> pa.RecordBatch:
            arrays = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, names=["word", "n"])

        for batch in batches:
            texts = batch.column(0).fill_null("")
            for start, end in words.blocks(texts):
                for text in texts.slice(start, end - start).to_pylist():
                    found.update(find(text.encode().lower().decode()))
                if len(found) > _COUNTED_WORDS:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    return docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def gram_dictionary(vocabulary: DataFrame, longest: int) -> dict[str, int]:
    """The most common grams of 2 to ``longest`` characters, and how often they occur in the words. ``^`` and ``$`` mark a word's ends."""
    marked = vocabulary.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("_word"))
    starts = marked.select("_word", F.explode(F.sequence(F.lit(1), F.length("_word") - 1)).alias("_start"))
    room = F.least(F.lit(longest), F.length("_word") - F.col("_start") + 1)
    grams = starts.select(
        F.explode(F.transform(F.sequence(F.lit(2), room), lambda size: F.substring("_word", F.col("_start"), size))).alias("gram")
    )
    common = grams.groupBy("gram").count().where(F.col("count") > COMMON_GRAM)
    return {row["gram"]: row["count"] for row in common.orderBy(F.desc("count"), "gram").limit(DICTIONARY_GRAMS).collect()}


def rarest_grams(word: str, dictionary: Mapping[str, int], longest: int) -> list[str]:
    """Grams of which two words that are one edit apart share at least one, if they have ``longest`` letters or more.

    A gram that occurs again in the word gets a number.
    """
    marked = f"^{word}$"
    grams, reading, seen = [], [0] * len(marked), Counter()
    for start in range(len(marked) - 1):
        end = start + 2
        while end < len(marked) and end - start < longest and marked[start:end] in dictionary:
            end += 1
        gram = marked[start:end]
        seen[gram] += 1
        grams.append((dictionary.get(gram, 0), gram if seen[gram] == 1 else f"{gram}{seen[gram]}"))
        for place in range(start, end):
            reading[place] += 1
    grams.sort()
    return [gram for _, gram in grams[: max(reading[1:-1], default=0) + 1]]


def near_words(vocabulary: DataFrame, longest: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of words of at least ``longest`` letters that one inserted, deleted or replaced letter tells apart."""
    context = vocabulary.sparkSession.sparkContext
    dictionary = context.broadcast(gram_dictionary(vocabulary, longest))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rarest_grams(word, dictionary.value, longest) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(found, pa.list_(pa.string()))], names=["word", "grams"])

    lists = vocabulary.select("word").mapInArrow(index, "word string, grams array<string>")
    lists = saved(lists.select("word", F.length("word").alias("size"), F.explode("grams").alias("gram")), "gram-lists")
    first = lists.select(F.col("word").alias("a"), F.col("size").alias("_a"), "gram")
    second = lists.select(F.col("word").alias("b"), F.col("size").alias("_b"), "gram")
    close = (F.col("a") < F.col("b")) & (F.abs(F.col("_a") - F.col("_b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return first.join(second, "gram").where(close).select("a", "b").distinct()


def group_variants(counts: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word with enough letters and occurrences.

    ``counts`` has each ``word`` once, with its number of occurrences ``n``. Words are near if one inserted, deleted or replaced
    letter tells them apart. A word's ``form`` is its most frequent near word (of equally frequent ones the first in code-point
    order), if that occurs at least ``times`` as often, and ``root`` is where forms lead in the end. A word without a form is
    its own root. NULL is no word.
    """
    words_ = saved(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n"), "vocabulary")
    near = near_words(words_, least_letters)
    both = near.union(near.select("b", "a"))
    other = words_.select(F.col("word").alias("b"), F.col("n").alias("_n"))
    best = both.join(other, "b").groupBy("a").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("_n")).alias("_less"), "b")).alias("_best"))
    best = best.select(F.col("a").alias("word"), "n_near", F.col("_best.b").alias("_form"), (-F.col("_best._less")).alias("_form_n"))
    follows = F.col("_form_n") >= times * F.col("n")
    formed = saved(words_.join(best, "word", "left").select(
        "word", F.when(follows, F.col("_form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(follows, F.col("_form_n")).alias("form_n"),
    ), "word-forms")

    # Counts grow along a chain of forms, so chains are short and never close. Each round doubles the way followed.
    roots = saved(formed.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("_by"), F.col("root").alias("_ahead"))
        further = roots.join(ahead, F.col("root") == F.col("_by"), "left")
        if further.where("_by is not null").isEmpty():
            break
        roots = saved(further.select("word", F.coalesce("_ahead", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
