"""Column mappings between a feed's short names and a target's long names.

A :class:`Mapping` is an ordered list of :class:`Mapper` entries (short name,
long name, declared type). It yields ``select`` lists under either naming,
the nullable long-named schema, and renames that conform values to the
declared types. Only column lists live on the driver; rows never do.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Mapper:
    """One mapped column. ``Mapper(name, type)`` maps a name to itself."""

    short: str
    dtype: T.DataType
    long: str | None = None

    @property
    def long_name(self) -> str:
        return self.long or self.short


@dataclass
class Mapping:
    """Mapped columns in registration order."""

    mappers: list[Mapper] = field(default_factory=list)

    def register(self, mapper: Mapper) -> Mapping:
        self.mappers.append(mapper)
        return self

    # Column lists
    def short_columns(self) -> list[Column]:
        return [F.col(f"`{m.short}`") for m in self.mappers]

    def long_columns(self) -> list[Column]:
        return [F.col(f"`{m.long_name}`") for m in self.mappers]

    def long_to_short(self) -> dict[str, str]:
        return {m.long_name: m.short for m in self.mappers}

    def long_schema(self) -> T.StructType:
        """The long-named schema, every field nullable."""
        return T.StructType([T.StructField(m.long_name, m.dtype, True) for m in self.mappers])

    def by_type(self, dtype: T.DataType, exclude: bool = False) -> list[Mapper]:
        """Mapped columns declared as ``dtype`` (or, with ``exclude``, all others)."""
        return [m for m in self.mappers if (m.dtype == dtype) != exclude]

    # DataFrame transforms
    def select_long(self, df: DataFrame) -> DataFrame:
        """The long-named columns, in registration order."""
        return df.select(*self.long_columns())

    def select_short(self, df: DataFrame) -> DataFrame:
        return df.select(*self.short_columns())

    def short_to_long(self, df: DataFrame) -> DataFrame:
        """Rename short names to long ones, conforming values to the declared types.

        A value that does not convert becomes null, so one bad cell never
        fails a load.
        """
        return df.select(*[F.col(f"`{m.short}`").try_cast(m.dtype).alias(m.long_name)
                           for m in self.mappers])

    def long_to_short_rename(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f"`{m.long_name}`").try_cast(m.dtype).alias(m.short)
                           for m in self.mappers])

    def select_by_type(self, df: DataFrame, dtype: T.DataType, exclude: bool = False,
                       long_names: bool = True) -> DataFrame:
        ms = self.by_type(dtype, exclude)
        return df.select(*[F.col(f"`{m.long_name if long_names else m.short}`") for m in ms])


# The position mapping of the end-of-day loader: account key and position date.
POSITION_MAPPING = (Mapping()
                    .register(Mapper("akey", T.StringType(), "acct_key"))
                    .register(Mapper("posndt", T.LongType(), "posn_as_of_dt")))
