"""Damaged flat CSV exports, read from their physical lines.

The input is a lines DataFrame ``(file_name, line_no, line binary)`` as produced by
:func:`visitflow.sources.lines.read_lines` (one row per physical line, the bytes
without ``\\n``). Line 1 of each file is its header. Two readers are offered:

* :func:`read_tolerant` assembles records (a quoted field may span lines), decodes each
  file in the encoding its bytes show, pads short records and rejects long ones;
* :func:`read_salvage` treats each non-blank line as a record, named by its own file's header, replaces undecodable
  bytes, and quarantines lines with an unbalanced quote or too many fields.

Both keep every column as text, so nothing is lost to type inference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions import csvfields as CF
from visitflow.functions.text import WHITESPACE_CLASS
from visitflow.operators.records import BLOCK_LINES, record_lines
from visitflow.session import stored

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BOM = "﻿"


def _raw_text(line):
    return line.cast("string")


def _strip_line(text, line_no):
    """Drop a trailing carriage return, and a byte-order mark at the start of line 1."""
    no_cr = F.regexp_replace(text, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per file: lines whose bytes are not valid UTF-8, and the encoding chosen
    (UTF-8 when every line decodes, else ISO-8859-1), with the line count."""
    invalid = F.count_if(~F.is_valid_utf8(_raw_text(F.col("line"))))
    return lines.groupBy("file_name").agg(
        invalid.cast("bigint").alias("invalid_lines"), F.count(F.lit(1)).cast("bigint").alias("lines")
    ).select("file_name", F.when(F.col("invalid_lines") == 0, UTF8).otherwise(LATIN1).alias("encoding"), "invalid_lines", "lines")


def count_lines(lines: DataFrame) -> DataFrame:
    """Per file: physical lines (blank ones included) and data lines after the header."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines")).select(
        "file_name", "lines", (F.col("lines") - 1).cast("bigint").alias("data_lines")
    )


def header_names(lines: DataFrame) -> list[str]:
    """Column names from line 1 (the first file's header; exports share one layout)."""
    first = lines.where(F.col("line_no") == 1).select(
        F.make_valid_utf8(_raw_text(F.col("line"))).alias("t")
    ).orderBy("t").limit(1).collect()
    if not first:
        return []
    text = first[0]["t"].lstrip(BOM).rstrip("\r")
    return text.split(",")


def _pad(fields, names: list[str]):
    return [CF.null_token(F.try_element_at(fields, F.lit(i + 1))).alias(n) for i, n in enumerate(names)]


# Salvage: one line, one record ----------------------------------------------------


def salvage_lines(lines: DataFrame) -> DataFrame:
    """Decoded data lines: bytes that are not UTF-8 become U+FFFD; BOM and trailing CR
    dropped; blank lines left out. Columns ``file_name, line_no, text``."""
    text = _strip_line(F.make_valid_utf8(_raw_text(F.col("line"))), F.col("line_no"))
    decoded = lines.select("file_name", "line_no", text.alias("text"))
    return decoded.where((F.col("line_no") > 1) & (F.col("text") != ""))


def _other_headers(lines: DataFrame, names: list[str]) -> DataFrame:
    """``file_name, header`` of the files whose line 1 names other columns than ``names``, or in another order."""
    text = _strip_line(F.make_valid_utf8(_raw_text(F.col("line"))), F.col("line_no"))
    headers = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.split(F.min(text), ",").alias("header"))
    return headers.where(F.array_join("header", ",") != ",".join(names))


def all_header_names(lines: DataFrame) -> list[str]:
    """Column names of all files: those of :func:`header_names`, then any that only other files have."""
    names = header_names(lines)
    more = _other_headers(lines, names).select(F.explode("header").alias("name")).distinct().collect()
    return names + sorted({r["name"] for r in more} - set(names))


def _salvage_classified(lines: DataFrame, names: list[str]) -> DataFrame:
    """Data lines with their ``fields`` in the order of ``names``, how many fields their own file's header
    doesn't name (``extra``), and the ``reason`` why a line can't be parsed."""
    d = salvage_lines(lines).withColumn("fields", CF.salvage_fields(F.col("text")))
    others = _other_headers(lines, names)
    width, fields = F.lit(len(names)), F.col("fields")
    if not others.isEmpty():
        d = d.join(others, "file_name", "left")
        own = F.col("header").isNotNull()
        width = F.when(own, F.size("header")).otherwise(width)
        placed = F.array(*[F.get("fields", (F.array_position("header", name) - 1).cast("int")) for name in names])
        fields = F.when(own, placed).otherwise(fields)
    extra = F.greatest(F.size("fields") - width, F.lit(0)).cast("bigint")
    balanced = CF.unescaped_quotes(F.col("text")) % 2 == 0
    reason = F.when(~balanced, "unbalanced_quote").when(F.col("extra") > 0, "too_many_fields")
    return d.withColumn("extra", extra).withColumn("reason", reason).withColumn("fields", fields)


def quarantine_lines(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Data lines that cannot be parsed: ``file_name, line_no, raw, reason``."""
    names = names or all_header_names(lines)
    trimmed = F.regexp_replace(F.col("text"), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    q = _salvage_classified(lines, names).where(F.col("reason").isNotNull())
    return q.select("file_name", "line_no", trimmed.alias("raw"), "reason")


def read_salvage(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Kept data lines as records: ``file_name, line_no`` and every column as text."""
    names = names or all_header_names(lines)
    kept = _salvage_classified(lines, names).where(F.col("reason").isNull())
    return kept.select("file_name", "line_no", *_pad(F.col("fields"), names))


def conform_columns(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Balanced-quote data lines cut or padded to the header's columns, with the number
    of fields dropped beyond the last column."""
    names = names or all_header_names(lines)
    d = _salvage_classified(lines, names).where(F.col("reason").isNull() | (F.col("reason") == "too_many_fields"))
    return d.select("file_name", "line_no", F.col("extra").alias("extra_fields"), *_pad(F.col("fields"), names))


# Tolerant: records may span lines -------------------------------------------------


def decoded_lines(lines: DataFrame, encodings: DataFrame | None = None) -> DataFrame:
    """Each line decoded in its file's encoding; BOM and trailing CR dropped."""
    enc = (encodings if encodings is not None else file_encodings(lines)).select("file_name", "encoding")
    joined = lines.join(F.broadcast(enc), "file_name", "left")
    text = F.when(F.col("encoding") == UTF8, F.decode("line", UTF8)).otherwise(F.decode("line", LATIN1))
    return joined.select("file_name", "line_no", _strip_line(text, F.col("line_no")).alias("text"))


def quotes_with_escapes(text: Column) -> tuple[Column, Column]:
    """Whether a quoted field is open after a line, if none or if one was open before it. A backslash escapes a quote."""
    return text.rlike(CF.OPENS_FROM_START), ~text.rlike(CF.CLOSES_FROM_QUOTED) | text.rlike(CF.OPEN_AFTER_CLOSE)


def assemble_records(decoded: DataFrame, left_open: Callable[[Column], tuple[Column, Column]] = quotes_with_escapes, block_rows: int = BLOCK_LINES) -> DataFrame:
    """Group physical data lines into records: ``file_name, record, first_line, text``.

    A line continues the previous record when that record left a quoted field open. Only flags are
    followed through the file (see :mod:`visitflow.operators.records`); the text joins back once.
    """
    body = decoded.where(F.col("line_no") > 1)
    blank = F.col("text") == ""
    from_closed, from_open = left_open(F.col("text"))
    flags = body.select("file_name", "line_no", blank.alias("blank"), (~blank & from_closed).alias("from_closed"), from_open.alias("from_open"))
    placed = record_lines(flags, block_rows).join(body.select("file_name", "line_no", "text"), ["file_name", "line_no"])
    alone = F.col("starts") & ~F.col("from_closed")
    single = placed.where(alone).select("file_name", "record", F.col("line_no").alias("first_line"), "text")
    joined = placed.where(~alone).groupBy("file_name", "record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts")
    ).select(
        "file_name", "record", F.col("parts")[0]["line_no"].alias("first_line"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"),
    )
    return single.unionByName(joined)


def parse_tolerant(records: DataFrame, names: list[str]):
    """``(kept, rejects)`` from assembled records: kept rows padded to the header,
    rejects (too many fields) with their raw text and reason."""
    r = records.withColumn("fields", CF.tolerant_fields(F.col("text")))
    too_many = F.size("fields") > len(names)
    kept = r.where(~too_many).select("file_name", "record", *_pad(F.col("fields"), names))
    rejects = r.where(too_many).select("file_name", "record", F.col("text").alias("raw"), F.lit("too_many_fields").alias("reason"))
    return kept, rejects


def read_tolerant(lines: DataFrame, names: list[str] | None = None):
    """``(kept, rejects)``: tolerant read of damaged exports; every record is one or
    the other, numbered 1.. within its file."""
    names = names or header_names(lines)
    return parse_tolerant(assemble_records(decoded_lines(lines)), names)


def read_tolerant_into(lines: DataFrame, rejects_path: str, names: list[str] | None = None) -> DataFrame:
    """The kept records of a tolerant read; rejected ones are written to ``rejects_path`` with their
    file, record number, raw text and reason. Records are assembled once for both."""
    names = names or header_names(lines)
    kept, rejects = parse_tolerant(stored(assemble_records(decoded_lines(lines)), "records"), names)
    rejects.write.mode("overwrite").parquet(rejects_path)
    return kept
