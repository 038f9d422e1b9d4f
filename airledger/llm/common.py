"""What the corpus operators share: written intermediate tables, null-safe joins and text buffers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.session import scratch_path

#: Bytes of text that one step of a numpy operator handles at a time; bounds a task's memory.
CHUNK_BYTES = 4 << 20
#: The column that tells rows apart whose ids do not, and the name that a table's own column of that name has meanwhile.
ROW, _OWN_ROW = "_row", "_row of the table"
#: Names for how often a row is taken and for 64 rows together.
TIMES, _LINE = "times of the row", "line of the row"

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
ASCII_LOWER = bytes.maketrans(_UPPER, _LOWER)


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """The DataFrame as a Parquet table in the cluster's shared folder.

    Later stages read the files, so a lost executor costs one read and not the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`written`, but the table is gone after the block. What comes of it is to be written by then."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns ``doc_id`` and ``text`` only; a null text becomes the empty text."""
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def numbered(docs: DataFrame) -> DataFrame:
    """The rows as a written table in which each has a number of its own, ``ROW``; ids may be null or repeat.

    Every filter holds such a copy of all texts, so it is packed more tightly than other tables.
    """
    docs = docs.withColumnRenamed(ROW, _OWN_ROW)
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows", compression="zstd")


def own_columns(rows: DataFrame) -> DataFrame:
    """Numbered rows as they were before."""
    return rows.drop(ROW).withColumnRenamed(_OWN_ROW, ROW)


def one_of_each(rows: DataFrame, groups: DataFrame, group: str, largest: bool = False) -> DataFrame:
    """The number, as ``doc_id``, of the row with the smallest or largest id in each group.

    ``groups`` tells the ``group`` of each of the numbered ``rows``, with the number as ``doc_id``. A null
    id loses to any other; of rows with equal ids one stays.
    """
    members = groups.select(F.col("doc_id").alias(ROW), group).join(rows.select("doc_id", ROW), ROW)
    best = F.max(F.struct("doc_id", ROW)) if largest else F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW))
    return members.groupBy(group).agg(best[ROW].alias("doc_id"))


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered rows whose number is among ``kept``'s ``doc_id`` values, without the number."""
    marked = marked_rows(rows, kept.select(F.col("doc_id").alias(ROW), F.lit(1).alias("times")))
    return own_columns(marked.drop(TIMES))


def marked_rows(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The numbered rows that ``marks`` (the number and a count of ``times``) names, with the count as ``TIMES``.

    The counts are written as bits, 64 rows to a line. Spark knows the size of that table and sends it to
    the texts while it is small; only beyond that do the texts move.
    """
    most = marks.agg(F.max("times")).first()[0] or 1
    planes = int(most).bit_length()
    place = (F.col(ROW).bitwiseAND(F.lit(63))).cast("int")
    shifted = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bits = [F.bit_or(F.when(F.shiftright("times", b).bitwiseAND(F.lit(1)) == 1, shifted)) for b in range(planes)]
    lines = marks.groupBy(F.shiftright(ROW, 6).alias(_LINE)).agg(*[F.coalesce(b, F.lit(0)).alias(f"{_LINE}{i}") for i, b in enumerate(bits)])
    lines = written(lines, "marked-rows")
    found = rows.withColumn(_LINE, F.shiftright(ROW, 6)).join(lines, _LINE)
    count = F.lit(0).cast("long")
    for b in range(planes):
        bit = F.call_function("shiftrightunsigned", F.col(f"{_LINE}{b}"), place).bitwiseAND(F.lit(1))
        count = count + bit * F.lit(1 << b)
    return found.withColumn(TIMES, count).where(F.col(TIMES) > 0).select(*rows.columns, TIMES)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes end to end, and where each text starts and ends in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(
    batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that need about ``most`` bytes; a longer text goes alone.

    A row needs its text's bytes and ``row_bytes`` more for what the operator keeps about it.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False) + row_bytes
    start = held = 0
    for i, n in enumerate(sizes):
        if held and held + n > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < len(sizes):
        yield batch.slice(start)


def words(text: str | None) -> list[bytes]:
    """The text's words: runs of anything but space, tab, line feed, \\v, \\f and carriage return."""
    return text.encode().split() if text else []


def crc32_of_id(column: str) -> Column:
    """crc32 of the id written as text: a split of the rows that every run repeats."""
    return F.crc32(F.col(column).cast("string").cast("binary"))
