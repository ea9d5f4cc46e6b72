"""Row histories against replaying the changes, and gaps in file numbers against listing all numbers."""

import random

from ledgerloom.operators.history import as_of, row_versions
from ledgerloom.plans.feeds import missing_file_numbers


def test_versions_equal_a_replay_up_to_each_moment(spark):
    rng = random.Random(3)
    stored = {f"k{i}": (rng.choice([None, "a"]), i) for i in range(6)}
    changes = [(f"k{rng.randint(0, 9)}", rng.randint(0, 12), rng.randint(0, 2), n, rng.choice("UUUD")) for n in range(70)]
    changes = [(*c, *((None, None) if c[4] == "D" else (rng.choice([None, "x", "y"]), rng.choice([None, c[3]])))) for c in changes]
    table = spark.createDataFrame([(k, *v) for k, v in stored.items()], "rowkey string, s string, n long")
    log = spark.createDataFrame(changes, "rowkey string, moment long, seq long, change_id long, op string, s string, n long")
    asked = [(f"k{k}", m) for k in range(11) for m in range(-1, 14)]
    history = row_versions(table, log, ["s", "n"], "moment", ["seq", "change_id"])
    got = {(r.k, r.m): (r.valid_from, r.valid_to, r.s, r.n) for r in as_of(spark.createDataFrame(asked, "k string, m long"), history, "k", "m").collect()}
    want = {}
    for k, m in asked:
        row, begun, own = stored.get(k), None, sorted((c for c in changes if c[0] == k), key=lambda c: c[1:4])
        for _, at, _, _, op, s, n in (c for c in own if c[1] <= m):
            old, begun = row or (None, None), at
            row = None if op == "D" else (old[0] if s is None else s, old[1] if n is None else n)
        if row:
            want[k, m] = (begun, min((c[1] for c in own if c[1] > m), default=None), *row)
    assert got == want and len(want) > 80


def test_gaps_in_file_numbers(spark):
    """Made-up files of three lines; a wrong trailer count rejects a file."""
    rng = random.Random(1)
    files = [(f"P_TRAN_20260105_{rng.choice(['AAA', 'BBB'])}{i}.dat", rng.randint(1, 60) + 999900, rng.random() < .7) for i in range(60)]
    rows = [(f, n, line) for f, no, ok in files for n, line in enumerate([f"HDR|X{no}\r", "body", f"TRL|{1 if ok else 5}"], 1)]
    rows += [("P_TRAN_20260105_AAAx.dat", 1, "HDR|12345"), ("short.dat", 1, "HDR|999999"), ("P_TRAN_20260105_CCC1.dat", 1, "XDR999999")]
    controls = spark.createDataFrame([], "file_name string, received_ts timestamp, header_count int, trailer_count int, declared_count long, count_adjust int")
    got = {tuple(r) for r in missing_file_numbers(spark.createDataFrame(rows, "file_name string, line_no long, line string"), controls).collect()}
    want = set()
    for series in ("AAA", "BBB"):
        own = [(no, ok) for f, no, ok in files if f.split("_")[3][:3] == series]
        held, run = {no for no, ok in own if ok}, []
        for no in range(min(own)[0], max(own)[0] + 2):
            if no in held or no > max(own)[0]:
                if run:
                    want.add((series, run[0], run[-1], len(run), sum(n in run for n, _ in own)))
                run = []
            else:
                run.append(no)
    assert got == want and len(want) > 10
