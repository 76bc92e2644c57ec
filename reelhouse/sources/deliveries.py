"""Delivered files as raw lines: discovery, parsing, validation and quarantine.

A delivery is a set of files under ``landing/DATE/batch-N/NAME``; each line of
a file is one row ``path, received_at, line_no, line``.  Everything here is a
per-line projection or a per-file aggregation, so a file of any size is
handled by many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import missing_to_null
from reelhouse.schemas import SOURCE_COLUMNS, source_file_name, source_of_file

BYTE_ORDER_MARK = "\ufeff"

# Declared column count of each delivered source, e.g. title.basics -> 9.
EXPECTED_FIELDS: dict[str, int] = {
    source_of_file(source_file_name(t)): len(cols) for t, cols in SOURCE_COLUMNS.items()
}
# Declared header line of each delivered source: its column names joined by tabs.
DECLARED_HEADERS: dict[str, str] = {
    source_of_file(source_file_name(t)): "\t".join(cols) for t, cols in SOURCE_COLUMNS.items()
}


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.element_at(F.split(path, "/"), -1)


def glob_regex(glob: str) -> str:
    """A case-sensitive, whole-name regular expression for a shell glob (``*``, ``?``)."""
    out = []
    for ch in glob:
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def without_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _literal_map(values: dict) -> Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])


def with_source(deliveries: DataFrame) -> DataFrame:
    """Lines of ``.tsv`` files only, with ``source`` (file name without ``.tsv``)."""
    name = file_name(F.col("path"))
    return deliveries.where(name.endswith(".tsv")).withColumn(
        "source", F.regexp_extract(name, r"^(.*)\.tsv$", 1)
    )


def source_manifest(deliveries: DataFrame, glob: str = "*.tsv") -> DataFrame:
    """One row per delivered file whose name matches ``glob``: path, file_name,
    received_at, lines (header included) and bytes (UTF-8 line bytes plus a
    line break each).  Raises when no file matches."""
    matched = deliveries.where(file_name(F.col("path")).rlike(glob_regex(glob)))
    manifest = matched.groupBy("path").agg(
        F.min("received_at").alias("received_at"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
    ).select("path", file_name(F.col("path")).alias("file_name"), "received_at", "lines", "bytes")
    if manifest.limit(1).count() == 0:
        raise FileNotFoundError(f"the delivery holds no file matching {glob!r}")
    return manifest


def data_lines(deliveries: DataFrame) -> DataFrame:
    """Data lines of ``.tsv`` files: after line 1 and non-empty once one trailing
    carriage return is removed.  Adds ``source`` and ``text`` (the cleaned line)."""
    lines = with_source(deliveries).withColumn("text", without_trailing_cr(F.col("line")))
    return lines.where((F.col("line_no") > 1) & (F.col("text") != ""))


def parse_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Split each data line at every tab (quotes are ordinary characters).

    A field that is exactly the missing marker or empty becomes NULL; text is
    not trimmed or case-folded.  ``expected`` is the source's declared count.
    """
    lines = data_lines(deliveries)
    raw = F.split(F.col("text"), "\t", -1)
    return lines.select(
        "path", "line_no", "source",
        F.transform(raw, missing_to_null).alias("fields"),
        F.size(raw).cast("int").alias("n_fields"),
        _literal_map(EXPECTED_FIELDS)[F.col("source")].cast("int").alias("expected"),
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per ``.tsv`` file: header check against the declared header, data, bad and empty lines.

    The header is line 1 without one leading byte-order mark and one trailing
    carriage return; it must equal the declared column names joined by tabs.
    """
    lines = with_source(deliveries).withColumn("text", without_trailing_cr(F.col("line")))
    header = F.regexp_replace(F.col("text"), "^" + BYTE_ORDER_MARK, "")
    expected = _literal_map(EXPECTED_FIELDS)[F.col("source")]
    body = F.col("line_no") > 1
    per_file = lines.groupBy("path", "source").agg(
        F.max(F.when(F.col("line_no") == 1, header)).alias("_header"),
        F.count(F.when(body & (F.col("text") != ""), 1)).alias("data_lines"),
        F.count(F.when(
            body & (F.col("text") != "") & (F.size(F.split("text", "\t", -1)) != expected), 1
        )).alias("bad_lines"),
        F.count(F.when(body & (F.col("text") == ""), 1)).alias("empty_lines"),
    )
    ok = F.coalesce(F.col("_header") == _literal_map(DECLARED_HEADERS)[F.col("source")], F.lit(False))
    return per_file.select(
        "path", "source", ok.alias("header_ok"),
        F.col("data_lines").cast("long"), F.col("bad_lines").cast("long"),
        F.col("empty_lines").cast("long"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )


def _open_quote(fields: Column) -> Column:
    """True when some field starts with a double quote and holds no other one."""
    return F.exists(
        fields,
        lambda f: f.startswith('"') & ((F.length(f) - F.length(F.regexp_replace(f, '"', ""))) == 1),
    )


def line_reasons(deliveries: DataFrame) -> DataFrame:
    """Every data line with the names of the loading rules it breaks (possibly none).

    Rules, in order: ``bad_header``, ``field_count``, ``open_quote``.  Also
    returns the line's ``source`` and raw ``text`` for loading.
    """
    files = validate_deliveries(deliveries).select("path", "header_ok")
    lines = data_lines(deliveries)
    raw = F.split(F.col("text"), "\t", -1)
    # One row per file: adaptive execution broadcasts it when it is small.
    joined = lines.join(files, "path", "left")
    reasons = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header")),
        F.when(F.size(raw) != _literal_map(EXPECTED_FIELDS)[F.col("source")], F.lit("field_count")),
        F.when(_open_quote(raw), F.lit("open_quote")),
    ))
    return joined.select(
        "path", "line_no", "line", "received_at", "source", "text", reasons.alias("reasons")
    )


def quarantine_bad_lines(deliveries: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, with the rules they break: path, line_no, line, reasons."""
    marked = line_reasons(deliveries)
    return marked.where(F.size("reasons") > 0).select("path", "line_no", "line", "reasons")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_delivery_report(deliveries: DataFrame) -> DataFrame:
    """Files that arrived after the date in their path: path, path_date, received_at, days_late."""
    files = deliveries.groupBy("path").agg(F.min("received_at").alias("received_at"))
    segment = F.element_at(F.split("path", "/"), 2)
    path_date = F.when(
        segment.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.to_date(segment, "yyyy-MM-dd")
    )
    dated = files.select("path", path_date.alias("path_date"), "received_at")
    late = F.datediff(utc_date(F.col("received_at")), F.col("path_date"))
    return dated.select("path", "path_date", "received_at", late.cast("int").alias("days_late")).where(
        F.col("days_late") >= 1
    )


def read_delimited_quoted(deliveries: DataFrame) -> DataFrame:
    """Parse data lines as a CSV reader with double-quote quoting on does.

    A field opening a quote that never closes swallows the following tabs,
    and the columns after it are NULL; short lines are padded and long lines
    truncated to the source's declared columns.  Empty fields and the missing
    marker become NULL.  Returns path, line_no, source and the ``fields``.
    """
    lines = data_lines(deliveries)
    parsed = None
    for table, cols in SOURCE_COLUMNS.items():
        source = source_of_file(source_file_name(table))
        schema = ", ".join(f"`{c}` string" for c in cols)
        record = F.from_csv(
            F.col("text"), schema, {"sep": "\t", "quote": '"', "mode": "PERMISSIVE"}
        )
        part = lines.where(F.col("source") == source).select(
            "path", "line_no", "source", record.alias("r")
        ).select(
            "path", "line_no", "source",
            F.array(*[missing_to_null(F.col(f"r.`{c}`")) for c in cols]).alias("fields"),
        )
        parsed = part if parsed is None else parsed.unionByName(part)
    return parsed
