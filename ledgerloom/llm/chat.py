"""Chat formatting at token level, with a loss mask and safe control tokens.

A conversation becomes ``<s>`` and then, per turn, ``[INST]role[/INST]text</s>``. Roles
and texts are encoded on their own and the four control tokens are spliced in as reserved
ids, so text never turns into control. Control strings that users type are escaped with a
backslash as well, which keeps the decoded text unambiguous, and reading it back removes
exactly what was added. The loss mask covers the texts of assistants.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = ("<s>", "[INST]", "[/INST]", "</s>")
_PLAIN = re.compile(r"(<|\[)(\\*)(/?(?:(?<=[<\\/])s>|INST\]))")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(/?(?:(?<=[<\\/])s>|INST\]))")
#: How the vocabulary's pre-tokenizer splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


def escape(text: str) -> str:
    """Put one more backslash inside everything that reads as a control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE encoding from a file of base64 tokens and ranks, with the control tokens after it."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={c: first + i for i, c in enumerate(CONTROL)})


def assemble(enc: tiktoken.Encoding, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of a conversation given as (role, text) turns."""
    start, inst, body, end = (enc.encode_single_token(c) for c in CONTROL)
    parts, trained = [[start]], [0]
    for role, text in turns:
        parts += [[inst], enc.encode_ordinary(escape(role)), [body], enc.encode_ordinary(escape(text)), [end]]
        trained += [0, 0, 0, int(role == "assistant"), 0]
    ends = np.cumsum([len(p) for p in parts])
    steps = np.zeros(ends[-1] + 1, np.int64)  # +1 where a trained segment starts, -1 where it ends
    np.add.at(steps, ends - [len(p) for p in parts], trained)
    np.subtract.at(steps, ends, trained)
    return np.concatenate([np.asarray(p, np.int32) for p in parts]), np.cumsum(steps[:-1]).astype(bool)


def read_back(enc: tiktoken.Encoding, ids: np.ndarray) -> list[tuple[str, str]]:
    """The (role, text) turns of an assembled conversation."""
    _, inst, body, end = (enc.encode_single_token(c) for c in CONTROL)
    at = [np.flatnonzero(ids == t).tolist() for t in (inst, body, end)]
    text = lambda lo, hi: unescape(enc.decode(ids[lo + 1:hi].tolist()))
    return [(text(a, b), text(b, c)) for a, b, c in zip(*at)]


def trained_text(enc: tiktoken.Encoding, ids: np.ndarray, mask: np.ndarray) -> str:
    """The text under the loss mask, each masked run decoded and unescaped on its own."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return "".join(unescape(enc.decode(ids[a:b].tolist())) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(conv_id, n_turns, input_ids, loss_mask) per conversation of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by turn, then role, then text; a null turn comes first. Null roles
    and texts are empty, repeated rows are turns of their own, and rows with a null
    conv_id form one conversation. ``vocabulary`` is the path of a .tiktoken rank file,
    by default the one in the folder that TOKENIZER_DIR names. One conversation must fit
    in a task's memory.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = load_encoding(path)
        for b in batches:
            talks = [[(t["role"], t["text"]) for t in x] for x in b.column(1).to_pylist()]
            done = [assemble(enc, t) for t in talks]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(t) for t in talks], pa.int64()), pa.array([i for i, _ in done], pa.list_(pa.int32())),
                 pa.array([m for _, m in done], pa.list_(pa.bool_()))], ["conv_id", "n_turns", "input_ids", "loss_mask"])

    return talks.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, "
                                 "input_ids array<int>, loss_mask array<boolean>")


def decode_conversations(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Read formatted conversations back: (conv_id, turns, trained_text, formatted_text)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = load_encoding(path)
        for b in batches:
            rows = [(np.asarray(i, np.int32), np.asarray(m, bool)) for i, m in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]
            turns = [[{"role": r, "text": t} for r, t in read_back(enc, i)] for i, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(turns, pa.list_(turn)), pa.array([trained_text(enc, *r) for r in rows], pa.string()),
                 pa.array([enc.decode(i.tolist()) for i, _ in rows], pa.string())],
                ["conv_id", "turns", "trained_text", "formatted_text"])

    return formatted.select("conv_id", "input_ids", "loss_mask").mapInArrow(
        run, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, turns array<struct<role string, text string>>, "
             "trained_text string, formatted_text string")


def chat_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format all conversations and describe what the formatted tokens hold, read back from them."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return decode_conversations(format_conversations(turns, vocabulary), vocabulary).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained_text").cast("long").alias("loss_chars"), F.sha2("trained_text", 256).alias("loss_sha256"),
        F.char_length("formatted_text").cast("long").alias("formatted_chars"))
