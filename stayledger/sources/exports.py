"""Reservation export files: profiling, record splitting, header mapping and file checks.

Export files arrive as rows of (path, received_at, body). Each file has its own delimiter,
line endings, header names and column order, so no single CSV reader setting fits a folder of
them. Profiling and header mapping are Spark SQL over the bodies; splitting a body into
records needs a small per-file tokenizer (quoted cells, mixed CR/LF/CRLF endings), which runs
on the executors through Arrow-batched ``mapInPandas``, one file body at a time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical export fields and their header aliases, by priority (headers are lower-cased
# and every run of characters outside a-z and 0-9 becomes one space before matching).
FIELD_ALIASES = {
    "confirmation_code": ["confirmation code", "confirmation", "code", "reservation code"],
    "status": ["status"],
    "guest_name": ["guest name", "guest", "name"],
    "contact": ["contact", "phone", "phone number", "contact number"],
    "adults": ["of adults", "adults"],
    "children": ["of children", "children"],
    "infants": ["of infants", "infants"],
    "start_date": ["start date", "check in", "checkin", "arrival", "arrival date", "from"],
    "end_date": ["end date", "check out", "checkout", "departure", "departure date", "to"],
    "nights": ["of nights", "nights"],
    "booked_date": ["booked", "booked date", "booking date", "date booked"],
    "listing": ["listing", "listing name", "property", "room"],
    "earnings": ["earnings", "amount", "payout", "total payout", "gross earnings", "revenue"],
}
FIELDS = tuple(FIELD_ALIASES)
REQUIRED_FIELDS = ("confirmation_code", "start_date", "listing")
# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "\t", "|")

# Characters of a file's first line that its delimiter is judged from.
DELIMITER_SAMPLE = 4000
# Records handed on at a time while a body is split.
PIECE_RECORDS = 5000

RECORD_SCHEMA = "path string, line int, cells array<string>"

# Characters a browser's String.trim removes, used to spot all-blank records.
_JS_SPACE = "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


def _without_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^\uFEFF", "")


def delimiter_of(body: Column, sample: int = DELIMITER_SAMPLE) -> Column:
    """The file's delimiter: the most frequent of comma, semicolon, tab and pipe on the first line
    (before the first CR or LF, within the first ``sample`` characters); ties go to the earlier
    one, comma when none occurs."""
    head = F.regexp_extract(F.substring(_without_bom(body), 1, sample), r"^[^\r\n]*", 0)
    counts = [
        F.struct((F.length(head) - F.length(F.replace(head, F.lit(d), F.lit("")))).alias("n"), F.lit(-i).alias("p"), F.lit(d).alias("d"))
        for i, d in enumerate(DELIMITERS)
    ]
    return F.greatest(*counts).getField("d")


def profile_files(files: DataFrame, sample: int = DELIMITER_SAMPLE) -> DataFrame:
    """Per file: its delimiter, whether it starts with a byte-order mark, and its line endings:
    'CRLF', 'LF' or 'CR' when only one kind occurs, 'mixed' for more than one, 'none' without
    any line break."""
    body = F.col("body")
    crlf = F.regexp_count(body, F.lit(r"\r\n"))
    cr = F.regexp_count(body, F.lit(r"\r(?!\n)"))
    lf = F.regexp_count(body, F.lit(r"(?<!\r)\n"))
    kinds = (F.when(crlf > 0, 1).otherwise(0) + F.when(cr > 0, 1).otherwise(0) + F.when(lf > 0, 1).otherwise(0))
    endings = (
        F.when(kinds == 0, "none").when(kinds > 1, "mixed").when(crlf > 0, "CRLF").when(lf > 0, "LF").otherwise("CR")
    )
    return files.select(
        "path",
        delimiter_of(body, sample).alias("delimiter"),
        F.coalesce(F.startswith(body, F.lit("\uFEFF")), F.lit(False)).alias("has_bom"),
        endings.alias("line_endings"),
    )


def split_records(text: str, delim: str) -> Iterator[list[str]]:
    """Split one export body into records of cells, one after another.

    A leading U+FEFF is dropped. Records end at CRLF, LF or CR outside quotes. A cell that
    starts with a double quote runs to the next lone quote and may hold delimiters, line breaks
    and doubled quotes (read as one); a CRLF inside it reads as LF; text after its closing quote
    is kept. A quote inside an unquoted cell is literal. A final line break adds no record, and
    records whose cells are all blank are dropped.
    """
    if text.startswith("\ufeff"):
        text = text[1:]
    plain = re.compile("[^" + re.escape(delim) + "\r\n]*")
    quoted = re.compile(r'"((?:[^"]+|"")*)("?)')
    row: list[str] = []
    i, n = 0, len(text)
    while i < n:
        if text[i] == '"':
            m = quoted.match(text, i)
            cell = m.group(1).replace('""', '"').replace("\r\n", "\n")
            i = m.end()
            if m.group(2):
                tail = plain.match(text, i)
                cell += tail.group(0)
                i = tail.end()
        else:
            m = plain.match(text, i)
            cell = m.group(0)
            i = m.end()
        row.append(cell)
        if i < n and text[i] == delim:
            i += 1
            if i < n:
                continue
            row.append("")
        elif i < n:
            i += 2 if text.startswith("\r\n", i) else 1
        if any(c.strip(_JS_SPACE) for c in row):
            yield row
        row = []


def _records_of_batches(batches):
    """(path, line, cells) of all bodies, in pieces of bounded size however many or long they are."""
    rows = (
        (path, line, cells)
        for pdf in batches
        for path, delim, body in zip(pdf["path"], pdf["delimiter"], pdf["body"])
        for line, cells in enumerate(split_records(body or "", delim), start=1)
    )
    while piece := list(islice(rows, PIECE_RECORDS)):
        paths, lines, cells = zip(*piece)
        yield pd.DataFrame({"path": paths, "line": pd.array(lines, dtype="int32"), "cells": cells})


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_records(files: DataFrame, sample: int = DELIMITER_SAMPLE) -> DataFrame:
    """Every non-blank record of every file as (path, line, cells), line 1 being the header.

    Cells are text exactly as written (untrimmed, quotes removed); short and long records keep
    their own length. Each body is split in one task.
    """
    # Files are spread over the shuffle partitions by path (an explicit count, so adaptive
    # execution keeps them apart even when the bodies are small): splitting and all the
    # cleaning downstream then run in parallel, one file never straddling two tasks.
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bodies = files.repartition(parts, "path").select("path", delimiter_of(F.col("body"), sample).alias("delimiter"), "body")
    return bodies.mapInPandas(_records_of_batches, RECORD_SCHEMA)


def normalize_header(cell: Column) -> Column:
    """Lower-case, every run of characters outside a-z and 0-9 as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(cell), "[^a-z0-9]+", " "))


def header_positions(records: DataFrame) -> DataFrame:
    """(path, field, position): each canonical field's 0-based column in the file's header.

    The first alias in the field's list that some header cell equals wins, at its leftmost
    column. The alias list is a fixed, tiny broadcast table.
    """
    spark = records.sparkSession
    aliases = spark.createDataFrame(
        [(f, a, rank) for f, names in FIELD_ALIASES.items() for rank, a in enumerate(names)],
        "field string, alias string, rank int",
    )
    cells = records.filter(F.col("line") == 1).select("path", F.posexplode("cells").alias("position", "cell"))
    hits = cells.join(F.broadcast(aliases), normalize_header(F.col("cell")) == F.col("alias"))
    return hits.groupBy("path", "field").agg(
        F.min_by("position", F.struct("rank", "position")).cast("int").alias("position")
    )


def check_files(files: DataFrame, records: DataFrame, positions: DataFrame) -> DataFrame:
    """Per file: 'no data' (fewer than two records), 'missing' (a required field unmapped,
    named in ``missing`` in required order) or 'ok'; with the count of records after the header."""
    counts = records.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    mapped = positions.groupBy("path").agg(F.collect_set("field").alias("_fields"))
    j = files.select("path").join(counts, "path", "left").join(mapped, "path", "left")
    have = F.coalesce(F.col("_fields"), F.array().cast("array<string>"))
    lacking = F.filter(F.array(*[F.lit(f) for f in REQUIRED_FIELDS]), lambda f: ~F.array_contains(have, f))
    n = F.coalesce(F.col("_n"), F.lit(0))
    status = F.when(n < 2, "no data").when(F.size(lacking) > 0, "missing").otherwise("ok")
    return j.select(
        "path",
        status.alias("status"),
        F.when(status == "missing", lacking).otherwise(F.array().cast("array<string>")).alias("missing"),
        F.greatest(n - 1, F.lit(0)).cast("bigint").alias("data_records"),
    )


def field_cells(records: DataFrame, positions: DataFrame, checks: DataFrame) -> DataFrame:
    """Data records of files that passed the check, with one raw text column per canonical
    field (``raw_<field>``), empty when the field is unmapped or the record is short."""
    ok = checks.filter(F.col("status") == "ok").select("path")
    wide = positions.join(ok, "path", "left_semi").groupBy("path").pivot("field", list(FIELDS)).agg(F.first("position"))
    data = records.filter(F.col("line") >= 2).join(wide, "path", "inner")
    return data.select(
        "path", "line", "cells",
        *[F.coalesce(F.get(F.col("cells"), F.col(f"`{f}`")), F.lit("")).alias(f"raw_{f}") for f in FIELDS],
    )
