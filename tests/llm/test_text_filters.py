"""Line dedup, quality rules, SimHash, decontamination and token counts against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from ledgerloom.llm import decontaminate, line_dedup, quality_rules, simhash, token_count

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with shared lines, near copies, nulls, empty, repeated and very long rows."""
    rng = random.Random(7)
    words = [w + m for w in ("ouwen", "thera", "édit", "STON", "ble", "a") for m in ("", ".", ",", "|", "###", "!!")]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(40)]
    made = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice(lines) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    made += [t.replace("thera", "therb", 1) for t in made[:10]] + [None, "", "\n\n", "a " * 20000, " ".join(lines * 20)] + made[:4]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(made)]
    return spark.createDataFrame(rows, DOCS).repartition(4), {i: t or "" for i, t, _ in rows}


def test_lines_in_many_documents_stay_in_the_last(docs):
    df, texts = docs
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    for d, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(d)
    gone = lambda d, line: len(k := key(line)) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != d
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedup_lines(df, 20, 3).collect()}
    for d, t in texts.items():
        kept = [x for x in t.split("\n") if not gone(d, x)]
        assert got[d] == (t.count("\n") + 1, t.count("\n") + 1 - len(kept), "\n".join(kept))
    assert sum(n for _, n, _ in got.values()) > 20


def test_text_measures_count_repeated_windows(docs):
    df, texts = docs
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(df).collect()}
    for d, t in texts.items():
        words = WORD.findall(t)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if seen[w] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in t.split("\n") if WORD.search(x)]
        r = got[d]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


@pytest.mark.parametrize("line, fails", [
    ("The harbour was quiet, and the boats lay still.", False),
    ("Home | Products | Prices | Contact", True),
    ("BUY!! NOW!! CHEAP!! BOATS!!", True),
    ("Copyright 2020. All rights reserved.", True),
    ("This work is licensed under the GNU General Public License, version 3.", True),
    ("The town council met on Monday and agreed, after a long debate, to rewrite its privacy policy.", False),
    ("", False),
])
def test_line_rules(spark, line, fails):
    from pyspark.sql import functions as F
    assert spark.range(1).select(quality_rules.line_fails(F.lit(line))).first()[0] is fails


def test_documents_that_lose_most_of_their_text_are_rejected(spark):
    prose = "The harbour was quiet that day, and nobody had seen the old boats leave before the morning came again. "
    menu = "Home | Products | Prices | Contact | About us | News | Help"
    rows = [(1, prose + "So we waited there."), (2, menu + "\n" + "x | " * 40 + "\nshort prose, that is all."), (3, None)]
    got = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_an_article_on_one_line_may_mention_a_stock_phrase(spark):
    article = " ".join(f"On day {i} the council of town {i * 7} heard speaker {i * 3}." for i in range(20)) + " Its privacy policy was last."
    r = quality_rules.apply_quality_rules(spark.createDataFrame([(1, article)], "doc_id long, text string")).first()
    assert r.kept and r.clean_text == article


def plain_fingerprint(text):
    words = WORD.findall(ascii_lower(text))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_duplicates_equal_all_pairs(docs):
    df, texts = docs
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    expected = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = simhash.near_duplicates(df).collect()
    assert {r.doc_id: r.fp % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(expected)


def test_fingerprints_link_within_the_bit_limit(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for p in list(prints):
        for _ in range(12):  # chains of small changes around each
            for b in rng.sample(range(64), rng.randint(1, 3)):
                p ^= 1 << b
            prints.add(p)
    signed = {p: p - 2**64 if p >> 63 else p for p in prints}
    for bits in (0, 2, 3):
        links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed.values()], "fp long").repartition(5), bits).collect()
        expected = components(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits])
        assert components(prints, [(r.a % 2**64, r.b % 2**64) for r in links]) == expected


def test_edit_distance_to_the_best_substring():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item):
            new = [i + 1]
            for j, x in enumerate(text):
                new.append(min(new[j] + 1, row[j + 1] + 1, row[j] + (c != x)))
            row = new
        return min(row)
    rng = random.Random(2)
    for _ in range(400):
        item, text = "".join(rng.choices("ab c", k=rng.randint(1, 70))), "".join(rng.choices("ab c", k=rng.randint(0, 90)))
        assert decontaminate.edit_distance_within(item, text) == plain(item, text)


def test_benchmark_items_are_found_despite_edits(spark):
    item = "Which of the following rivers flows through the largest number of capital cities in Europe?"
    texts = [f"Quiz. {item} The Danube.", item.upper().replace(" ", "\n"), item.replace("rivers", "river"),
             item.replace("largest number of capital cities", "most towns"), None, "", "Rivers flow through cities."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "An item that no document holds at all.")], "item_id long, text string")
    assert sorted(tuple(r) for r in decontaminate.benchmark_matches(docs, items).collect()) == [(0, 1, 0), (1, 1, 0), (2, 1, 1)]
    assert sorted(r.doc_id for r in decontaminate.remove_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    assert decontaminate.remove_contaminated(docs, items.limit(0)).count() == len(texts)


def test_short_items_match_whole_words_only():
    finder = decontaminate.ItemFinder([(1, "Ten"), (2, "Yes"), (3, "said")], .05)
    assert finder.find("He often said yesterday") == {3: 0}
    assert decontaminate.ItemFinder([(1, "首都是哪里")], .05).find("问题：法国的首都是哪里呢") == {1: 0}
    assert finder.find("ten. yes") == {1: 0, 2: 0} and finder.find(None) == {}


def test_token_counts_equal_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models, normalizers
    rng = random.Random(4)
    for trial in range(30):  # whole-number scores make ties common
        pieces = {"".join(rng.choices("▁abc", k=rng.randint(1, 4))): float(-rng.randint(1, 4)) for _ in range(25)}
        if trial % 3:  # spaces only at the start of pieces, as in real vocabularies
            pieces = {p: s for p, s in pieces.items() if "▁" not in p.lstrip("▁")} | ({"▁": -3.0} if trial % 3 == 1 else {})
        tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0, byte_fallback=False))
        tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
        counter = token_count.PieceCounter({"<unk>": 0.0, **pieces}, byte_pieces=False)
        for text in ["", " ", "  a b", *("".join(rng.choices("abc d", k=rng.randint(1, 40))) for _ in range(50))]:
            assert counter.count(text) == len(tokenizer.encode(text).ids), (pieces, text)


def test_indented_code_counts_as_one_uncut_text():
    counter = token_count.load_counter(os.path.join(os.environ["TOKENIZER_DIR"], token_count.VOCABULARY))
    for text in ["def f(x):\n        return x", "    a  b   c", " " * 40 + "end ", "\n\n  - item\n      text"]:
        assert counter.count(text) == counter.word("▁" + text.replace(" ", "▁"))
    assert counter.count("x" + " " * 8 + "return") < 5


@pytest.mark.parametrize("job", [
    lambda d: line_dedup.dedup_lines(d), lambda d: quality_rules.apply_quality_rules(d), lambda d: simhash.near_duplicates(d),
    lambda d: token_count.count_tokens(d)])
def test_empty_tables_and_clashing_columns(spark, job):
    extra = spark.createDataFrame([(None, None, 1, 2, "x", 3)], "doc_id long, text string, n_lines int, fp int, kept string, pos int")
    assert job(extra).count() == 1
    assert job(extra.limit(0)).count() == 0
