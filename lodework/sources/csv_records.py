"""Split CSV files into records, handling quoted newlines and stray quotes, with multiple tasks per file.

Reading a file top to bottom, the first unconsumed line forms a record with the lines after it if together they are well
formed and match the header's field count. Otherwise that line alone is malformed and parsing resumes at the next line.

Only a line with an odd quote count can open or close a multiline record, and it can only pair with the next such line.
A chunk of lines (the ``stretch`` column) therefore depends on earlier chunks only through whether its first odd-quote
line closes a record. Each chunk is evaluated for both cases, then a pass over the chunk summaries picks the right one.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from lodework.functions.csv_fields import count_fields, count_quotes
from lodework.operators.batches import arrow_schema
from lodework.operators.lookups import lookup_join, join_group_aggregates
from lodework.sources.files import qualify_path
from lodework.workspace import checkpoint, stage_as_parquet

STRETCH_LINES = 100_000

_SPANS_TYPE = "array<struct<first_line: bigint, last_line: bigint>>"
_TAIL_TYPE = "struct<first_line: bigint, fields: bigint>"
_CHUNK_SUMMARY_SCHEMA = f"""
    file_name string, stretch bigint, width int, head_end bigint, head_commas bigint,
    spans_if_closed {_SPANS_TYPE}, tail_if_closed {_TAIL_TYPE}, spans_otherwise {_SPANS_TYPE}, tail_otherwise {_TAIL_TYPE}
"""
_CLOSED_HEAD_SCHEMA = "file_name string, stretch bigint, head_start bigint"


class _OpenRecord(NamedTuple):
    """A record that starts at ``first_line`` and is still inside quotes. ``fields`` is its field count so far."""

    first_line: int
    fields: int


def cut_records(spark: SparkSession, path: str, allow_crlf: bool = False) -> DataFrame:
    """Split all files at or under ``path`` into records, assigning each line to exactly one row.

    Each row has ``file_name`` (relative to the path), 1-based ``first_line`` and ``last_line``, ``record_text`` and
    ``status``: 'header' for line 1, otherwise 'ok' or 'malformed'. If a header is malformed, so are all its records.
    Lines are split on LF. With ``allow_crlf``, a trailing carriage return is also stripped from each record.
    """
    lines_df = _read_numbered_lines(spark, path, allow_crlf).withColumn(
        "place", struct("file_name", "line_no")
    )
    span_lines_df = _find_multiline_spans(lines_df, allow_crlf).select(
        "*", explode(sequence("first_line", "last_line")).alias("line_no")
    )
    span_lines_df = checkpoint(
        span_lines_df.select(
            struct("file_name", "line_no").alias("place"), "first_line", "last_line"
        )
    )
    joined_df = lookup_join(lines_df, span_lines_df, "place", "left")

    line = _strip_carriage_return(col("line"), allow_crlf)
    status = when(col("line_no") == 1, "header").when(
        count_fields(line) == col("width"), "ok"
    )
    single_line_df = joined_df.filter("first_line IS NULL").select(
        "file_name", "line_no", "line_no", status.otherwise("malformed"), line
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line"))).line
    record_text = _strip_carriage_return(array_join(sorted_lines, "\n"), allow_crlf)
    multiline_groups = joined_df.filter("first_line IS NOT NULL").groupBy(
        "file_name", "first_line", "last_line"
    )
    return multiline_groups.agg(
        lit("ok").alias("status"), record_text.alias("record_text")
    ).union(single_line_df)


def _strip_carriage_return(text: Column, allow_crlf: bool) -> Column:
    return (
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
        if allow_crlf
        else text
    )


def _read_numbered_lines(spark: SparkSession, path: str, allow_crlf: bool) -> DataFrame:
    """Read each ``line`` with its ``file_name``, ``line_no`` and the field count of its file's header (``width``)."""
    root = qualify_path(spark, path).partition(":")[2]
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = stage_as_parquet(
        raw_df.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    blocks_df = lines_df.groupBy("file", "block").agg(
        count("*").alias("lines"), F.min(struct("position", "line")).alias("first")
    )
    file_window = Window.partitionBy("file").orderBy("block")
    file_path = expr(
        "url_decode(replace(regexp_replace(file, '^[^:]*:(//(?=/))?', ''), '+', '%2B'))"
    )
    relative_path = when(
        file_path.startswith(f"{root}/"), substr(file_path, lit(len(root) + 2))
    )
    block_metadata_df = blocks_df.select(
        "file",
        "block",
        relative_path.when(file_path == root, substring_index(file_path, "/", -1))
        .otherwise(file_path)
        .alias("file_name"),
        (
            F.sum("lines").over(file_window) - col("lines") + 1 - col("first.position")
        ).alias("shift"),
        first(count_fields(_strip_carriage_return(col("first.line"), allow_crlf)))
        .over(file_window)
        .alias("width"),
    )
    joined_df = join_group_aggregates(lines_df, block_metadata_df, ["file", "block"])
    return joined_df.selectExpr(
        "file_name", "position + shift AS line_no", "line", "width"
    )


def _find_multiline_spans(lines_df: DataFrame, allow_crlf: bool) -> DataFrame:
    """Find the ``first_line`` and ``last_line`` of each multiline record without shuffling the line text."""
    line = _strip_carriage_return(col("line"), allow_crlf)
    quote = lit('"')
    has_odd_quotes = count_quotes(line) % 2 == 1
    quoted_df = lines_df.filter(
        (col("line_no") > 1) & col("line").contains('"')
    ).select(
        "file_name",
        expr(f"line_no DIV {STRETCH_LINES} AS stretch"),
        "width",
        "line_no",
        has_odd_quotes.alias("odd"),
        when(has_odd_quotes, count_fields(concat(line, quote))).alias(
            "fields_if_opening"
        ),
        (
            count_fields(concat(quote, line, when(has_odd_quotes, "").otherwise(quote)))
            - 1
        ).alias("commas_if_inside"),
    )
    chunks_df = checkpoint(
        _apply_per_group(
            quoted_df.groupBy("file_name", "stretch"),
            _summarize_chunk,
            _CHUNK_SUMMARY_SCHEMA,
        )
    )
    summaries_df = chunks_df.drop("spans_if_closed", "spans_otherwise")
    closed_heads_df = _apply_per_group(
        summaries_df.groupBy("file_name"), _find_closed_heads, _CLOSED_HEAD_SCHEMA
    )
    head_span_sql = "array(struct(head_start AS first_line, head_end AS last_line))"
    return chunks_df.join(closed_heads_df, ["file_name", "stretch"], "left").selectExpr(
        "file_name",
        f"inline(if(head_start IS NULL, spans_otherwise, {head_span_sql} || spans_if_closed))",
    )


def _apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], list[dict]], ddl: str
) -> DataFrame:
    schema = arrow_schema(ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(func(group), schema)

    return groups.applyInArrow(process_group, ddl)


def _summarize_chunk(quoted: pa.Table) -> list[dict]:
    """Summarize a chunk in one row.

    The *head* runs through the first odd-quote line, and the *tail* is the record left open at the end of the chunk.
    Spans and tail are computed for both cases: the head either closes an earlier record or does not.
    """
    columns = quoted.sort_by("line_no").select(
        ["line_no", "odd", "fields_if_opening", "commas_if_inside"]
    )
    line_nos, odd_quote_flags, _, comma_counts = columns = [
        column.to_pylist() for column in columns
    ]
    head_length = (
        odd_quote_flags.index(True) + 1
        if True in odd_quote_flags
        else len(odd_quote_flags)
    )
    lines = list(zip(*columns))
    summary = quoted.select(["file_name", "stretch", "width"])[:1].to_pylist()[0]
    summary["head_end"] = line_nos[head_length - 1] if True in odd_quote_flags else None
    summary["head_commas"] = (
        None if None in comma_counts[:head_length] else sum(comma_counts[:head_length])
    )
    summary["spans_if_closed"], summary["tail_if_closed"] = _scan_spans(
        lines[head_length:], summary["width"]
    )
    summary["spans_otherwise"], summary["tail_otherwise"] = _scan_spans(
        lines, summary["width"]
    )
    return [summary]


def _scan_spans(
    lines: Iterable[tuple], width: int | None
) -> tuple[list[tuple[int, int]], _OpenRecord | None]:
    """Return the multiline spans and any record left open, assuming no record is open before the first line."""
    spans, open_record = [], None
    for line_no, has_odd_quotes, fields_if_opening, commas_if_inside in lines:
        open_record = _extend_open_record(open_record, commas_if_inside)
        if has_odd_quotes and open_record and open_record.fields == width:
            spans.append((open_record.first_line, line_no))
            open_record = None
        elif has_odd_quotes:
            open_record = (
                _OpenRecord(line_no, fields_if_opening) if fields_if_opening else None
            )
    return spans, open_record


def _find_closed_heads(summaries: pa.Table) -> list[dict]:
    """Return the chunks of one file whose head closes a record, each with that record's first line number."""
    closed_heads, open_record = [], None
    for summary in summaries.sort_by("stretch").to_pylist():
        open_record = _extend_open_record(open_record, summary["head_commas"])
        if summary["head_end"] is not None:
            closes_record = open_record and open_record.fields == summary["width"]
            if closes_record:
                closed_heads.append(summary | {"head_start": open_record.first_line})
            tail = summary["tail_if_closed" if closes_record else "tail_otherwise"]
            open_record = tail and _OpenRecord(**tail)
    return closed_heads


def _extend_open_record(
    record: _OpenRecord | None, comma_count: int | None
) -> _OpenRecord | None:
    return (
        None
        if record is None or comma_count is None
        else _OpenRecord(record.first_line, record.fields + comma_count)
    )
