"""Chat transcripts as token ids with a loss mask over the assistant's words.

A conversation is rendered whole and encoded once, with the place of every token in the rendered text. The mask
comes from comparing these places with the places of the assistant's texts, both sorted, by binary search.

The template is ``<|turn|>role<|text|>text<|end|>`` for each turn. Its three control strings are tokens of their own,
so no other token runs across the edge of a text. In roles and texts ``<|`` becomes ``<||``, so they never hold a
control string, and taking the extra bar away again gives the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import with_arrow_columns

TURN, TEXT, END = CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
_PARTS = re.compile("|".join(map(re.escape, CONTROLS)))


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def render(roles: list[str], texts: list[str], learn_from: str) -> tuple[str, np.ndarray]:
    """The conversation in the template, and the sorted start and end of each text by the role to learn from."""
    parts, spans, size = [], [], 0
    for role, text in zip(roles, texts):
        head, text = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learn_from:
            spans.append((size + len(head), size + len(head) + len(text)))
        parts += [head, text, END]
        size += len(head) + len(text) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def inside(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted spans."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    last = np.searchsorted(spans[:, 0], starts, side="right") - 1
    return (last >= 0) & (ends <= spans[last, 1]) & (starts < ends)


def chat_tokenizer(path: str):
    """The tokenizer of a file, with the template's control strings as tokens added behind its vocabulary."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens([AddedToken(x, normalized=False, special=False) for x in CONTROLS])
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_chats(
    turns: DataFrame, tokenizer_path: str, learn_from: str = "assistant", conversation_col: str = "conv_id",
    turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``formatted`` text, ``input_ids``, ``loss_mask`` (1 where the model learns) and
    ``token_starts`` and ``token_ends``, each token's place in the formatted text in characters.

    Turns come in the order of their number; a tie goes by role, then text, and NULL comes first. A NULL role or text is empty.
    Repeated rows are repeated turns. Turns without a conversation id are left out. One conversation has to
    fit a task's memory, as it has to fit a model's context.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    chats = turns.where(F.col(conversation_col).isNotNull()).groupBy(conversation_col).agg(
        F.array_sort(F.collect_list(turn)).alias("_turns")
    )

    def encode() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = chat_tokenizer(tokenizer_path)

        def of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            texts, ids, masks, starts, ends = [], [], [], [], []
            for chat in batch.column("_turns"):
                turns = chat.as_py()
                text, spans = render([t["role"] for t in turns], [t["text"] for t in turns], learn_from)
                encoded = tokenizer.encode(text, add_special_tokens=False)
                places = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                texts.append(text)
                ids.append(np.array(encoded.ids, np.int32))
                starts.append(places[:, 0])
                ends.append(places[:, 1])
                masks.append(inside(places[:, 0], places[:, 1], spans).astype(np.int8))
            numbers = pa.list_(pa.int32())
            return {
                "formatted": pa.array(texts, pa.string()), "input_ids": pa.array(ids, numbers),
                "loss_mask": pa.array(masks, pa.list_(pa.int8())),
                "token_starts": pa.array(starts, numbers), "token_ends": pa.array(ends, numbers),
            }

        return of

    added = "formatted string, input_ids array<int>, loss_mask array<tinyint>, token_starts array<int>, token_ends array<int>"
    return with_arrow_columns(chats, added, encode).drop("_turns")


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns' roles and texts, read back from the formatted text."""
    parts = _PARTS.split(formatted)
    return [(unescape(role), unescape(text)) for role, text in zip(parts[1::3], parts[2::3])]


def masked_text(formatted: str, mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text under the loss mask, read back through the tokens' places."""
    mask = mask.astype(bool)
    out = []
    runs = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))).reshape(-1, 2)
    for first, stop in runs:
        out.append(unescape(formatted[int(starts[first]) : int(ends[first:stop].max())]))
    return "".join(out)
