"""Counting the tokens of a unigram tokenizer without producing them.

Text is cut where a space follows another character, so a run of spaces stays whole, unless
the vocabulary has pieces that reach across such places. An Aho-Corasick automaton lists vocabulary piece that ends at each position of a word, longest first, and dynamic programming carries only the best score and its number of pieces. A later piece wins only
with a strictly better score, which is the tokenizer's own rule for ties. Characters
without a piece cost the unknown score; each counts as its UTF-8 bytes where the
vocabulary has byte pieces, else a run of them counts as one token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "\u2581"
VOCABULARY = "piece_bpe_32k.model"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS, CACHED_LENGTH = 1 << 20, 64


class PieceCounter:
    """Counts the pieces of the best segmentation of a text under a scored vocabulary."""

    def __init__(self, scores: dict[str, float], byte_pieces: bool):
        self.unknown, self.byte_pieces = min(scores.values()) - UNKNOWN_PENALTY, byte_pieces
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.known: dict[str, int] = {}
        across = any(SPACE in piece.lstrip(SPACE) for piece in scores)
        cuts = not across and (SPACE in scores or byte_pieces)  # else a run of unknown characters may reach across
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*" if cuts else "(?s).+").findall

    def word(self, word: str) -> int:
        """Tokens of one word, which starts with the space mark."""
        n = len(word)
        best, count, unknown = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        hits = self.pieces.iter(word)
        hit = next(hits, None)
        for end in range(1, n + 1):
            score, tokens, single, missing = None, 0, False, False
            while hit and hit[0] == end - 1:
                length, value = hit[1]
                single |= length == 1
                if score is None or best[end - length] + value > score:
                    score, tokens = best[end - length] + value, count[end - length] + 1
                hit = next(hits, None)
            if not single and (score is None or best[end - 1] + self.unknown > score):
                score, missing = best[end - 1] + self.unknown, True
                tokens = count[end - 1] + (len(word[end - 1].encode()) if self.byte_pieces else not unknown[end - 1])
            best[end], count[end], unknown[end] = score, tokens, missing
        return int(count[n])

    def count(self, text: str | None) -> int:
        """Tokens of a text with a space put before it; a null or empty text has none."""
        if not text:
            return 0
        total, known = 0, self.known
        for w in self.words(SPACE + text.replace(" ", SPACE)):
            n = known.get(w)
            if n is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                n = self.word(w)
                if len(w) <= CACHED_LENGTH:
                    known[w] = n
            total += n
        return total


@lru_cache(maxsize=2)
def load_counter(path: str) -> PieceCounter:
    """A counter for the pieces and scores of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    return PieceCounter(scores, any(model.is_byte(i) for i in ids))


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) for every document.

    ``vocabulary`` is the path of a sentencepiece model, by default the one in the folder
    that TOKENIZER_DIR names; its pieces and scores are read as a unigram vocabulary.
    Null and empty texts have 0 tokens. Every row is counted, repeated ones too.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(path)
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([counter.count(t.as_py()) for t in b.column(1)], pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def token_counts(spark, data_dir: str) -> DataFrame:
    """Tokens of every document under the default vocabulary."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
