"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary is raw sample text
for Zstandard. A text is cut into pieces, so that the dictionary matters throughout and not only at the
start, and the language whose pieces take the fewest bytes in all wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import with_arrow_columns

SAMPLE_TEXTS = 100
"""Texts sampled for each language's dictionary, about."""
SAMPLE_CHARS = 400
"""Characters taken of each sampled text."""
PIECE_BYTES = 4096
SETTINGS = {
    "window_log": 18, "hash_log": 16, "chain_log": 16, "search_log": 3, "min_match": 4, "target_length": 16,
    "strategy": zstandard.STRATEGY_GREEDY,
}
"""Short matches count: word parts tell languages apart, and lower levels of compression miss them."""
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    samples: dict[str, bytes]
    """Dictionary text by language."""

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(
            write_content_size=False, write_checksum=False, write_dict_id=False, **SETTINGS
        )
        made = {}
        for language, sample in self.samples.items():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            made[language] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
        return made


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Dictionaries from a sample of about ``SAMPLE_TEXTS`` different labelled texts per language.

    The sample depends on the texts alone, so reruns agree. Rows without text or language are ignored. What
    comes to the driver is bounded by the number of languages.
    """
    rows = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    chance = F.xxhash64(text_col).bitwiseAND((1 << 40) - 1) / (1 << 40)
    different = F.greatest(F.approx_count_distinct(F.xxhash64(text_col)), F.lit(1))
    sizes = {row[0]: row[1] for row in rows.groupBy(lang_col).agg(different).collect()}
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col(lang_col) == language, SAMPLE_TEXTS / n).otherwise(share)
    start = F.greatest(F.lit(1), (F.length(text_col) - SAMPLE_CHARS) / 2).cast("int")
    picked = rows.where(chance < share).select(lang_col, F.lower(F.col(text_col).substr(start, F.lit(SAMPLE_CHARS))))
    samples: dict[str, list[str]] = {}
    for language, text in sorted(picked.distinct().collect()):
        samples.setdefault(language, []).append(text)
    return LanguageModel({language: "\n".join(texts).encode() for language, texts in samples.items()})


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.005, text_col: str = "text"
) -> DataFrame:
    """``docs`` with the language of each whole text.

    Added columns: ``lang_pred``, the language whose dictionary makes the text smallest, or ``und`` for a text
    that is NULL or has no letter; ``lang_score`` from 0 to 1, which grows with the lead over the second best;
    ``lang_accepted``, false for ``und`` and where the second best needs less than ``min_margin`` (a share of the best's
    bytes) more. Ties go to the first language by name. A model of one language accepts every text with letters; an
    empty model knows no language and answers ``und``.
    """
    languages = sorted(model.samples)

    def judge():
        compressors = [model.compressors()[language] for language in languages]

        def of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            names, scores, accepted = [], [], []
            for text in batch.column(text_col):
                text = text.as_py()
                if not languages or not text or not _LETTER.search(text):
                    names.append(UNKNOWN), scores.append(0.0), accepted.append(False)
                    continue
                data = memoryview(text.lower().encode())
                pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors])
                best = int(sizes.argmin())
                lead = 1.0 if len(sizes) == 1 else float((np.partition(sizes, 1)[1] - sizes[best]) / sizes[best])
                names.append(languages[best]), scores.append(lead / (lead + 0.02)), accepted.append(lead >= min_margin)
            return {
                "lang_pred": pa.array(names, pa.string()),
                "lang_score": pa.array(scores, pa.float64()),
                "lang_accepted": pa.array(accepted, pa.bool_()),
            }

        return of

    return with_arrow_columns(docs, "lang_pred string, lang_score double, lang_accepted boolean", judge)


def keep_identified(docs: DataFrame, model: LanguageModel, min_margin: float = 0.005, text_col: str = "text") -> DataFrame:
    """The documents whose language is clear, with their own columns only."""
    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"))
    return identify_language(packed, model, min_margin, "_text").where("lang_accepted").select("_row.*")
