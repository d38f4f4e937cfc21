"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding, label),
each as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.context import new_run_dir
from skyledger.llm import byte_pairs, chat, contamination, language, lattice, minhash, mixing, quality, spelling, surrogates, token_files, urls, whitening
from skyledger.llm.batches import with_arrow_columns
from skyledger.sources.feeds import table_path

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
"""Host, path and verdict: which crawled pages to take."""
SOURCE_WEIGHTS = (5, 2, 1)
WORD_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How texts are cut before ``BYTE_RANKS`` applies."""
END_ID = 2
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "not a secret").encode()
"""Set the environment variable of this name, and keep it, for surrogates that nobody else can derive."""
GOOD_FROM = 0.3
"""Quality score from which a text counts as good."""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_: Column) -> Column:
    """A fifth of the documents, which models don't learn from."""
    return F.crc32(id_.cast("string").cast("binary")) % 5 == 0


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages"), rules)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(docs, _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, span: total + span["n_words"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "longest_start", "longest_words",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )


def documents_without_personal_data(spark: SparkSession, folder: str, key: bytes = SURROGATE_KEY) -> DataFrame:
    """Each document with surrogates for the personal data in its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, and digests of what can be read back from the result."""
    formatted = chat.format_chats(turns, tokenizer_path(CHAT_TOKENIZER))

    def read_back(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        arrays = [batch.column(name) for name in ("formatted", "loss_mask", "token_starts", "token_ends")]
        for text, mask, starts, ends in zip(*arrays):
            text = text.as_py()
            turns = chat.parse_chat(text)
            loss = chat.masked_text(text, *(np.array(x.values) for x in (mask, starts, ends)))
            spoken = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((
                len(turns), hashlib.sha256(spoken.encode()).hexdigest(), len(loss),
                hashlib.sha256(loss.encode()).hexdigest(), len(text),
            ))
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return {name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds))}

    added = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    digests = with_arrow_columns(formatted, added, lambda: read_back)
    return digests.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids to files, and list what the files hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(
        _table(spark, folder, "documents"), path, tokenizer_path(WORD_TOKENIZER), END_ID, drops_space=True
    )

    def checksums(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        lists = batch.column("input_ids")
        ids = np.asarray(lists.values).astype("<u4", copy=False)
        bounds = np.asarray(lists.offsets)
        return {"ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())}

    rows = with_arrow_columns(token_files.read_token_files(spark, path), "ids_crc32 bigint", lambda: checksums)
    return rows.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents by byte pairs, decode the ids again, and list digests of both."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ranks = tokenizer_path(BYTE_RANKS)
    encoded = byte_pairs.encode_texts(docs, ranks, BYTE_PATTERN).select("doc_id", "token_ids")
    decoded = byte_pairs.decode_ids(encoded, ranks)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from labels of the documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    learn_from = docs.where(~held_out(F.col("doc_id")))
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, quality.learn_quality(learn_from, labels))
    score = F.col("quality_score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
        (score >= GOOD_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return minhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return lattice.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the four directions in which embeddings differ most, scaled to unit variance."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    rows = whitening.whiten(vectors, whitening.fit_whitening(vectors))
    rows = rows.select("*", F.posexplode("whitened").alias("_place", "_whitened"))
    return rows.select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.col("fitted").alias("n"), "deviation",
        F.col("_whitened").alias("whitened"), F.get("explained", "_place").alias("explained"), "identity_error",
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of the documents' texts, with the more frequent word that each is a variant of."""
    return spelling.group_variants(spelling.count_words(docs))
