"""Intraday position changes merged into the keyed position table as a stream.

State is the change-log summary per row key (see
:func:`ledgerloom.operators.keyed.change_log_summary`). Summaries merge by
maxima, so a change counts by its ``seq`` whatever micro-batch carries it,
and a replayed batch changes nothing. Each batch writes the merged summary
and the positions it gives for the key ranges it touches, under the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators import keyed
from ledgerloom.operators.versions import CHANGE_ORDER
from ledgerloom.plans.positions import POSITION_VALUES
from ledgerloom.sinks.slices import key_range, touched_slices

POSITION_OUTPUTS = ["base", "summary", "positions"]


def position_upsert_step(base: DataFrame):
    """A ``VersionedBatchWriter`` step applying streamed changes to the ``base`` position table.

    The first batch lays the base table out by key range; the others read and rewrite only the
    ranges that they touch.
    """

    def step(prev, batch, batch_id, write) -> None:
        summary = keyed.change_log_summary(batch, POSITION_VALUES, CHANGE_ORDER)
        touched = touched_slices(batch, key_range()) if prev else []
        if prev:
            summary = keyed.merge_summaries(prev.only("summary", touched), summary, POSITION_VALUES)
        stored = prev.only("base", touched) if prev else write("base", base, key_range())
        merged = write("summary", summary, key_range(), touched)
        table = keyed.apply_summary(stored, merged, POSITION_VALUES).select(*base.columns)
        write("positions", table, key_range(), touched, ("rowkey",))

    return step
