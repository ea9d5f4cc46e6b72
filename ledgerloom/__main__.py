"""Run one job over a data folder: ``python -m ledgerloom <job> <data_dir> [output]``.

Jobs are the ``(spark, data_dir)`` functions of :mod:`ledgerloom.plans`, named
``module.function`` (``positions.eod_position_load``). Without ``output`` the
first rows are shown; with it, the result is written there as Parquet (the
folder must not exist yet).
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 3) or "." not in argv[0]:
        print(__doc__)
        return 2
    module, func = argv[0].rsplit(".", 1)
    job = getattr(importlib.import_module(f"ledgerloom.plans.{module}"), func)
    spark = SparkSession.builder.appName(f"ledgerloom {argv[0]}").getOrCreate()
    result = job(spark, argv[1])
    if len(argv) == 3:
        result.write.parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
