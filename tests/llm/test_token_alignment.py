"""Token alignment against plain Python over the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerloom.llm import token_alignment


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in plain} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in plain)}
    docs, counts = [], Counter()
    for doc_id, text in rows:
        tokens = [[(i, bytes(byte[c] for c in t)) for i, t in zip(e.ids, e.tokens)] for e in [a.encode(" " + (text or ""), add_special_tokens=False)]]
        tokens.append([(i, bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                       for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text or ""))])
        if not text or any(b"".join(t for _, t in x) != (" " + text).encode() for x in tokens):
            tokens = [[], []]
        spans = []
        for x in tokens:
            end, out = 0, []
            for i, t in x:
                out.append((i, end, end := end + len(t)))
            spans.append(out)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in x if lo <= s and e <= hi) for x in spans) for lo, hi in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        counts.update(links)
        docs.append((doc_id, *map(len, spans), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(d, na, nb, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), sha)
            for d, na, nb, g, links, sha in docs]


@pytest.mark.parametrize("at_once, slice_pairs", [(64, 1 << 16), (2, 300)])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, at_once, slice_pairs):
    monkeypatch.setattr(token_alignment, "SLICES_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", slice_pairs)
    rng = random.Random(3)
    bits = ["The", " harbour", " wasn't", " quiet", "\n", "  ", " 2024", "ß", "日本", "é", " </s>", "<|endoftext|>", "\t", "🙂", ".", " ", "ing", "\x00", "x" * 40]
    rows = [(i, "".join(rng.choices(bits, k=rng.randint(1, 60)))) for i in range(120)]
    rows += [(1, None), (None, ""), (7, " "), (8, "a▁b"), (9, "word " * 800), *rows[:5]]  # U+2581 reads back as a space
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_a int, block string").repartition(3)
    got = [tuple(r) for r in token_alignment.align_tokens(docs).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    for empty in (docs.limit(0), docs.where("text = ''")):
        assert [r.n_links for r in token_alignment.align_tokens(empty).collect()] == [0] * empty.count()


def test_pair_numbers_are_minimal_and_perfect():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 1 << 30, 20000))
    known, other, slices = pairs[::2], pairs[1::2], 5
    rows = []
    for s in range(slices):
        sizes, bits, order = token_alignment.build_slice(known[token_alignment.slice_of(known, 1000, slices) == s])
        rows.append({"slice": s, "sizes": sizes, "bits": np.packbits(bits).tobytes(), "pairs": order.tobytes()})
    numbers = token_alignment.PairNumbers(rows, slices, 1000)
    assert sorted(numbers.of(known).tolist()) == list(range(len(known))) and (numbers.of(other) == -1).all()
