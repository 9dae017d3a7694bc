"""Files of multi-line records, read in parallel with every record exactly once.

A separator is one character repeated, such as the two line feeds of a blank
line.  Spark can divide a file exactly at single characters, wherever its pieces
begin and end, but a piece may start inside a separator.  So each piece looks
for the first place where a separator must begin: after any other character.
From there on it cuts records by itself.  What lies before, and its last record,
may belong to records that cross pieces; these few edges are put together in
file order and cut once more.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def cut_pieces(scan: DataFrame, sep: str, edges: bool) -> DataFrame:
    """The records that lie within one piece of a file, or else the pieces' edges.

    ``scan`` has (value, file, start, size): text between single characters of
    ``sep`` in file order, and the piece it is in.  Edges are (file, start, size,
    last, text, length): the text before the first certain separator, its end
    included, and the last record so far; one of them carries the piece's length.
    """
    full, one = sep.encode(), sep[0].encode()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, before, rest, length = None, b"", None, 0

        def ends():
            rows = [(False, before)] + ([] if rest is None else [(True, rest)])
            names = ("file", "start", "size", "last", "text", "length")
            return [dict(zip(names, (*piece, last, text, length * (i == 0)))) for i, (last, text) in enumerate(rows)]

        found: list = []
        for batch in batches:
            files, starts, sizes = (batch.column(name) for name in ("file", "start", "size"))
            at = 0
            while at < len(batch):
                now = (files[at].as_py(), starts[at].as_py(), sizes[at].as_py())
                # Most batches lie in one piece; else look for its end.
                to = len(batch)
                if (files[to - 1].as_py(), starts[to - 1].as_py()) != now[:2]:
                    to = next(i for i in range(at, to) if (files[i].as_py(), starts[i].as_py()) != now[:2])
                text = one.join(batch.column("value").slice(at, to - at).to_pylist()) + one
                at = to
                if now != piece:
                    found += ends() if edges and piece else []
                    piece, length, before, rest = now, 0, b"", None
                length += len(text)
                if rest is None:
                    # At the start of a file the first separator is certain as it is.
                    before += text
                    sure = before.find(full, len(before) - len(before.lstrip(one)) if now[1] else 0)
                    if sure < 0:
                        continue
                    before, text, rest = before[: sure + len(full)], before[sure + len(full) :], b""
                *whole, rest = (rest + text).split(full)
                if not edges:
                    found += [{"file": now[0], "record": record} for record in whole if record]
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        if edges and piece:
            yield pa.RecordBatch.from_pylist(ends(), schema)

    if edges:
        schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("size", pa.int64()), ("last", pa.bool_()), ("text", pa.binary()), ("length", pa.int64())])
        return scan.mapInArrow(cut, "file string, start long, size long, last boolean, text binary, length long")
    schema = pa.schema([("file", pa.string()), ("record", pa.binary())])
    return scan.mapInArrow(cut, "file string, record binary").select("file", F.col("record").cast("string"))


def crossing_records(edges: DataFrame, sep: str) -> DataFrame:
    """(file, record) of the records at the edges of pieces.

    A last record goes on in the following pieces up to the next certain
    separator.  Splitting tells nothing of a final separator character, and Spark
    skips a byte order mark; the size of the file shows whether they are there.
    Of a compressed file, whose size says nothing, one final character is dropped.
    """
    whole = Window.partitionBy("file")
    chain = edges.select(
        "*",
        F.sum(F.col("last").cast("long")).over(whole.orderBy("start", "last")).alias("chain"),
        F.sum(F.col("last").cast("long")).over(whole).alias("chains"),
        (F.sum("length").over(whole) - F.col("size")).alias("excess"),
    )
    texts = F.transform(F.array_sort(F.collect_list(F.struct("start", "last", F.col("text").cast("string").alias("text")))), lambda part: part["text"])
    joined = chain.groupBy("file", "chain", "chains", "excess").agg(F.array_join(texts, "").alias("text"))
    marked = F.when((F.col("chain") == 0) & F.col("excess").isin(-3, -2), F.concat(F.lit(BYTE_ORDER_MARK), "text")).otherwise(F.col("text"))
    surplus = (F.col("chain") == F.col("chains")) & ~F.col("excess").isin(-3, 0)
    text = F.when(surplus, F.substring(marked, F.lit(1), F.length(marked) - 1)).otherwise(marked)
    pattern = "".join(f"\\x{{{ord(c):x}}}" for c in sep)
    return joined.select("file", F.explode(F.split(text, pattern)).alias("record"))


def read_record_files(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """(file, record) for every record of the files at ``path``, repeated ones included.

    ``sep`` is one character, two times or more.  Separators are found from the
    start of a file without overlap; the last record may lack its own.  Empty
    records are left out, and with line feeds as separator leading line feeds too.
    All other characters stay.  The rows are the same for any
    ``spark.sql.files.maxPartitionBytes``.
    """
    if len(sep) < 2 or set(sep) != {sep[0]}:
        raise ValueError(f"a separator is one character, two times or more, got {sep!r}")
    place = ["file_path", "file_block_start", "file_size"]
    names = ["file", "start", "size"]
    lines = spark.read.text(path, lineSep=sep[0])
    scan = lines.select(F.col("value").cast("binary").alias("value"), *[F.col(f"_metadata.{p}").alias(n) for p, n in zip(place, names)])
    records = cut_pieces(scan, sep, edges=False).union(crossing_records(cut_pieces(scan, sep, edges=True), sep))
    if sep[0] == "\n":
        records = records.withColumn("record", F.regexp_replace("record", r"^\n+", ""))
    return records.where(F.col("record") != "")


def write_text_files(rows: DataFrame, folder: str, name: str, text: str) -> None:
    """Write each row's text, unchanged, as a UTF-8 file of its own: ``<folder>/<name>.txt``.

    ``folder`` is a local or mounted path or an address that Arrow's file
    systems know (hdfs, s3, gs).  A file appears under its name only when it is
    complete, so a task that runs again does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        files, base = FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))
        files.create_dir(base, recursive=True)
        for batch in batches:
            for key, value in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                partial = f"{base}/.{uuid.uuid4().hex}"
                with files.open_output_stream(partial) as out:
                    out.write(value or b"")
                files.move(partial, f"{base}/{key}.txt")
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(batch)], pa.int64())})

    named = rows.select(F.col(name).cast("string"), F.col(text).cast("binary"))
    named.mapInArrow(write, "n long").write.format("noop").mode("overwrite").save()
