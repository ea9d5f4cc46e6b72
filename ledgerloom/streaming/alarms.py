"""Alarms for things that should arrive within a time limit and don't.

Both alarms run on event time: a stream's clock is the latest arrival it has shown, and the
slower of two streams counts. A wait therefore ends once both streams have moved past it, so
results depend neither on how rows fall into micro-batches nor on restarts. A stream that falls
silent stops the clock; rows with only an arrival time keep it going.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.session import path_exists
from ledgerloom.streaming.postings import start_versioned

FILE_REPORT = "file_name string, status string, reported_ts timestamp"


def missing_halves(files: DataFrame, controls: DataFrame, wait_seconds: int = 3600, lateness: str = "0 seconds") -> DataFrame:
    """Report each feed file once: COMPLETE, MISSING_CONTROL or MISSING_FILE, as (file_name, status, reported_ts).

    ``files`` and ``controls`` are streams of (file_name, arrived). The earliest arrival of each
    counts, and whichever comes first waits ``wait_seconds`` for the other, that moment
    included. A complete file is reported as of its second arrival, another as of the end of
    the wait. What arrives later changes nothing: one small row per reported file stays in the
    state. ``lateness`` is how far a stream's rows may be out of order.
    """
    import pandas as pd

    wait = pd.Timedelta(seconds=wait_seconds)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first = list(state.get) if state.exists else [None, None, False]  # file, control (epoch microseconds), reported
        if state.hasTimedOut:
            at = [None if t is None else pd.Timestamp(t, unit="us") for t in first[:2]]
            begun = min(t for t in at if t is not None)
            complete = None not in at and max(at) - begun <= wait
            status = "COMPLETE" if complete else "MISSING_CONTROL" if at[0] == begun else "MISSING_FILE"
            state.update((*first[:2], True))
            yield pd.DataFrame({"file_name": [key[0]], "status": [status], "reported_ts": [max(at) if complete else begun + wait]})
            return
        for rows in batches:
            for is_file, arrived in zip(rows["is_file"], rows["arrived"]):
                half, at = 0 if is_file else 1, int(arrived.value // 1000 if arrived.unit == "ns" else arrived.as_unit("us").value)
                first[half] = at if first[half] is None else min(first[half], at)
        if key[0] is None or first[2]:
            return
        state.update(tuple(first))
        # Timers are in whole milliseconds and fire once the clock has passed them.
        state.setTimeoutTimestamp(max((min(t for t in first[:2] if t is not None) + wait_seconds * 1_000_000) // 1000 + 1,
                                      state.getCurrentWatermarkMs() + 1))

    arrivals = [s.select("file_name", F.lit(is_file).alias("is_file"), "arrived").withWatermark("arrived", lateness)
                for s, is_file in ((files, True), (controls, False))]
    return arrivals[0].union(arrivals[1]).groupBy("file_name").applyInPandasWithState(
        follow, FILE_REPORT, "file_at long, control_at long, reported boolean", "append", GroupStateTimeout.EventTimeTimeout)


@dataclass(frozen=True)
class Watch:
    """An alarm that judges each micro-batch of ``arrivals`` as a table.

    ``step(previous, batch, write)`` keeps the tables named in ``kept`` between batches, as a
    ``VersionedBatchWriter`` step does, and returns the batch's reports, each with an event_id.
    """

    arrivals: DataFrame
    kept: list[str]
    step: Callable[..., DataFrame]


def unconfirmed_postings(postings: DataFrame, positions: DataFrame, wait_days: int = 7, lateness: str = "0 seconds") -> Watch:
    """Postings whose account gets no position in time: event_id, txn_id, acct_key, due_ts.

    ``postings`` is a stream of posting messages, ``positions`` one of (acct_key, arrived). Any
    position of the account that arrives with the posting or up to ``wait_days`` after it
    confirms the posting. Copies of a message count once. A posting is held until its deadline
    has passed, then it is reported or forgotten.

    Time is cut into periods of ``wait_days``. Only the account's last position in the posting's
    period and its first one in the next period can decide, so a posting meets one row, however
    many positions its account has.
    """
    import pandas as pd

    wait, slack = wait_days * 86_400_000_000, pd.Timedelta(lateness) // pd.Timedelta(microseconds=1)
    period, none = F.expr(f"(at - pmod(at, {wait})) div {wait}"), F.lit(None).cast("long")
    arrivals = postings.select("event_id", "txn_id", "acct_key", F.unix_micros("ingest_ts").alias("at"), F.lit(True).alias("is_posting")).union(
        positions.select(none, none, "acct_key", F.unix_micros("arrived"), F.lit(False)))

    def over(clocks: DataFrame | None) -> int:
        """Postings from before this moment have passed their deadline on both streams' clocks."""
        at = [r["at"] for r in clocks.where("at IS NOT NULL").collect()] if clocks else []
        return min(at) - slack - wait if len(at) == 2 else -(1 << 62)

    def step(prev, batch, write) -> DataFrame:
        latest = lambda rows: rows.groupBy("is_posting").agg(F.max("at").alias("at"))
        shown = latest(batch)
        judged = over(prev["clocks"] if prev else None)
        ended = over(write("clocks", latest(prev["clocks"].union(shown)) if prev else shown))
        ends = batch.where("NOT is_posting AND acct_key IS NOT NULL").select("acct_key", F.inline(F.array(
            F.struct(period.alias("period"), F.col("at").alias("last"), none.alias("next")), F.struct((period - 1).alias("period"), none.alias("last"), F.col("at").alias("next")))))
        ends = write("positions", (prev["positions"].union(ends) if prev else ends).where(F.col("period") >= judged // wait)
                     .groupBy("acct_key", "period").agg(F.max("last").alias("last"), F.min("next").alias("next")))
        sent = batch.where("is_posting AND event_id IS NOT NULL").select("event_id", "txn_id", "acct_key", "at")
        held = (prev["waiting"].union(sent) if prev else sent).where(F.col("at") >= judged).withColumn("period", period)
        confirmed = F.coalesce(F.col("last") >= F.col("at"), F.lit(False)) | F.coalesce(F.col("next") <= F.col("at") + wait, F.lit(False))
        waiting = write("waiting", held.join(ends, ["acct_key", "period"], "left").where(~confirmed)
                        .select(*sent.columns).dropDuplicates(["event_id", "at"]))
        return waiting.where(F.col("at") < ended).select("event_id", "txn_id", "acct_key", F.timestamp_micros(F.col("at") + wait).alias("due_ts"))

    return Watch(arrivals, ["clocks", "positions", "waiting"], step)


def start_alarm(reports: DataFrame | Watch, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append an alarm's reports to Parquet files, each once, also after a restart."""
    if isinstance(reports, DataFrame):
        return reports.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    spark, kept = reports.arrivals.sparkSession, f"{checkpoint}/kept"

    def step(prev, batch, batch_id, write) -> None:
        begun_before = path_exists(spark, f"{kept}/batch_id={batch_id}") and path_exists(spark, out_dir)
        new = reports.step(prev, batch, write)
        if begun_before:  # a stop may have come between the reports and the end of the batch
            new = new.join(spark.read.schema(new.schema).parquet(out_dir).select("event_id"), "event_id", "left_anti")
        new.write.mode("append").parquet(out_dir)

    return start_versioned(spark, reports.arrivals, kept, checkpoint, reports.kept, step)[0]
