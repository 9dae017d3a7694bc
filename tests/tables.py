"""Write small hand-made tables into a fresh data folder for the jobs to read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from linkrank.sources.tables import SCHEMAS


def data_folder(spark, **tables) -> str:
    """A new folder holding ``<name>.parquet`` for every table given as rows."""
    folder = tempfile.mkdtemp(prefix="linkrank-test-data-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def revision(article_id, rev_id, title, ts_text, main, ingested=None, editor="ed", editor_id=1):
    ingested = ingested or dt.datetime(2011, 1, 1)
    return (rev_id, article_id, title, ts_text, editor, editor_id, main, ingested)


# A made-up revision history for the ranking examples: renames, a timestamp
# on a cutoff, one after it, a bad timestamp, repeated and self links.
HISTORY = [
    revision(1, 10, "A", "2001-06-01T00:00:00Z", "MAIN B"),
    revision(1, 11, "A", "2006-01-23T02:39:36Z", "MAIN B C B A"),
    revision(1, 12, "A", "2008-05-01T00:00:00Z", "MAIN D"),
    revision(2, 20, "B", "2002-01-01T00:00:00Z", "MAIN C\tX"),
    revision(3, 30, "C_old", "2003-01-01T00:00:00Z", "MAIN B"),
    revision(3, 31, "C", "2005-01-01T00:00:00Z", "MAIN A"),
    revision(4, 40, "D", "2004-01-01T00:00:00Z", "MAIN"),
    revision(5, 50, "E", "not-a-date", "MAIN A"),
    revision(6, 60, "F", "2007-01-01T00:00:01Z", "MAIN A MAIN"),
]


def dump_text(rows) -> str:
    """Render revision rows in the dump layout, records separated by a blank line."""
    out = []
    for rev_id, article_id, title, ts_text, editor, editor_id, main, _ in rows:
        out.append(
            f"REVISION {article_id} {rev_id} {title} {ts_text} {editor} {editor_id}\n"
            f"CATEGORY\nIMAGE\n{main}\nTALK\nUSER {editor}\nMINOR 0\n\n"
        )
    return "".join(out)
