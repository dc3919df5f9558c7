"""Records of large CSV files, cut in parallel.

A value in quotes may hold line breaks, so a reader that starts in the middle of a file can't tell
whether a line break ends a record. It can once it knows whether its part begins inside quotes, and
that is so if the parts before it hold an odd number of quotes. So the quotes of each part are
counted first. Then every part puts its own lines together to records, and only a record that crosses
the border of two parts has to be joined.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kinds of text in a part of a file, in their order: the rest of a record that an earlier part began,
# the file's header, whole records, and the beginning of a record that a later part ends.
REST, HEADER, RECORD, BEGINNING = range(4)
_COLUMNS = ["file", "block", "kind", "text"]


def _join_lines(batches: Iterator[pd.DataFrame], quoted_starts: set[tuple[str, int]]) -> Iterator[pd.DataFrame]:
    """Put the lines of each part, which come in order, together to records."""
    place, kind, quoted, lines = None, RECORD, False, []
    for batch in batches:
        found = []
        for file, block, odd, value in zip(batch["file"], batch["block"], batch["odd"], batch["value"]):
            if place != (file, block):
                if lines:
                    found.append((*place, BEGINNING if kind == RECORD else kind, "\n".join(lines)))
                place, lines = (file, block), []
                quoted = place in quoted_starts
                kind = REST if quoted else HEADER if block == 0 else RECORD
            lines.append(value)
            quoted ^= odd
            if not quoted:
                found.append((file, block, kind, "\n".join(lines)))
                kind, lines = RECORD, []
        yield pd.DataFrame(found, columns=_COLUMNS)
    if lines:
        yield pd.DataFrame([(*place, BEGINNING if kind == RECORD else kind, "\n".join(lines))], columns=_COLUMNS)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record of the CSV files at ``path``, without their headers, as column ``text``.

    A header has to fit the first part of its file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (quotes % 2 == 1).alias("odd"),
        "value",
    )
    # One row for each part of a file reaches the driver.
    parts = lines.groupBy("file", "block").agg(F.count_if("odd").alias("odd")).orderBy("file", "block").collect()
    quoted_starts, file, quoted = set(), None, False
    for part in parts:
        quoted = quoted and part.file == file
        file = part.file
        if quoted:
            quoted_starts.add((file, part.block))
        quoted ^= part.odd % 2 == 1
    joined = lines.mapInPandas(partial(_join_lines, quoted_starts=quoted_starts), "file string, block bigint, kind int, text string")
    records = joined.where(F.col("kind") == RECORD).select("text")
    if not quoted_starts:
        return records
    # At most two rows for each part.
    pieces = joined.where(F.col("kind").isin(REST, BEGINNING))
    begun = F.last(F.when(F.col("kind") == BEGINNING, F.col("block")), ignorenulls=True)
    pieces = pieces.withColumn("begun", begun.over(Window.partitionBy("file").orderBy("block", "kind")))
    ordered = F.sort_array(F.collect_list(F.struct("block", "kind", "text")))
    crossing = pieces.groupBy("file", "begun").agg(F.array_join(ordered["text"], "\n").alias("text"))
    return records.unionByName(crossing.select("text"))
