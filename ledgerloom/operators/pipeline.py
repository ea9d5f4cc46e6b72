"""Batch load chains: extract once, then transform and load steps in order.

A transform replaces the current table; a load writes it and passes it on, so
a chain may feed several sinks. Each step receives the batch id. A step that
raises :class:`HaltBatch` fails the job; :class:`SkipBatch` ends this batch
cleanly so the next batch can run. Any other exception propagates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame


class HaltBatch(Exception):
    """Stop the chain and fail the job."""


class SkipBatch(Exception):
    """Stop the chain for this batch only; the caller may run the next batch."""


@dataclass(frozen=True)
class Transform:
    fn: Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class Load:
    fn: Callable[[DataFrame, int], None]


@dataclass
class ChainResult:
    batch_id: int
    completed: bool
    table: DataFrame | None
    reason: str | None = None


@dataclass
class Chain:
    """``Chain(extract, batch_id).then(step)...run()``."""

    extract: Callable[[int], DataFrame]
    batch_id: int
    steps: list = field(default_factory=list)

    def then(self, step: Transform | Load) -> Chain:
        if not isinstance(step, Transform | Load):
            raise TypeError(f"a chain step is a Transform or a Load, not {type(step).__name__}")
        self.steps.append(step)
        return self

    def run(self) -> ChainResult:
        """Run the steps. A table read by a later step is persisted before a load writes it."""
        current = self.extract(self.batch_id)
        persisted: list[DataFrame] = []
        try:
            for i, step in enumerate(self.steps):
                if isinstance(step, Transform):
                    current = step.fn(current, self.batch_id)
                else:
                    if i < len(self.steps) - 1:
                        current = current.persist(StorageLevel.MEMORY_AND_DISK)
                        persisted.append(current)
                    step.fn(current, self.batch_id)
        except SkipBatch as e:
            return ChainResult(self.batch_id, False, None, str(e))
        finally:
            for df in persisted:
                df.unpersist()
        return ChainResult(self.batch_id, True, current)
