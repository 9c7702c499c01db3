"""Read CSV files in parallel splits, even when quoted fields contain line breaks.

A line break ends a record if and only if an even number of quotes precedes it. Spark's built-in
reader cannot know that count mid-file, so it reads each multiline file in a single task. Here, a
first pass counts the quotes in each split, and a prefix sum determines whether the split starts
inside a quoted field. Each split then assembles its own lines into records. Only the fragments at
split boundaries are shuffled, to be merged with those of adjacent splits.
"""

import csv
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from citydesk.errors import InputError
from citydesk.functions.text import concat_text
from citydesk.session import ship_module_with_tasks, clone_session
from citydesk.storage import scratch_table

ship_module_with_tasks(__name__)

SPLIT_BYTES = 128 * 1024 * 1024

# The split list is broadcast to every executor, so its size is capped. This allows for 250 TB.
MAX_SPLITS = 2_000_000

# Matches an RFC 4180 field (quoted, or without quotes and line breaks) and its trailing comma.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\n]*+),'

_SPLIT_COLUMNS = ["file", "start"]
_QUOTED_CHARS = 80


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` in order, with the split it starts in and its quote parity (`odd`)."""
    line = col("value")
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        make_valid_utf8(line).alias("line"),
        (n_quotes % 2).alias("odd"),
    )


def _split_key() -> Column:
    return struct(xxhash64("file").alias("file"), "start")


def _compute_split_quote_state(lines: DataFrame) -> DataFrame:
    """Return each split's `key` and `begins_quoted` flag. Raise if a file ends inside quotes."""
    quote_counts = lines.groupBy(*_SPLIT_COLUMNS).agg(F.sum("odd").alias("odd"))
    file_window = Window.partitionBy("file")
    prefix_sum = F.sum("odd").over(file_window.orderBy("start")) - col("odd")
    splits = scratch_table(
        quote_counts.select(
            *_SPLIT_COLUMNS,
            (prefix_sum % 2 == 1).alias("begins_quoted"),
            (F.sum("odd").over(file_window) % 2 == 1).alias("is_cut_off"),
        )
    )
    truncated_file_expr = F.min(when(col("is_cut_off"), col("file")))
    n_splits, truncated_file = splits.agg(count("*"), truncated_file_expr).first()
    if truncated_file:
        raise InputError(f"{truncated_file} ends inside a quoted field")
    if n_splits > MAX_SPLITS:
        raise InputError(f"{n_splits} pieces are too many; choose larger ones")
    return splits.select(_split_key().alias("key"), "begins_quoted")


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slice batches at split boundaries, keying each slice by `(file, start, begins_quoted)`."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in _SPLIT_COLUMNS
        )
        end_indices = sorted(set().union(*run_ends))
        for start_idx, end_idx in zip([0, *end_indices], end_indices):
            split_info = tuple(
                batch[name][start_idx].as_py()
                for name in (*_SPLIT_COLUMNS, "begins_quoted")
            )
            yield split_info, batch.slice(start_idx, end_idx - start_idx)


def _iter_fragments(
    batches: Iterable[pa.RecordBatch], in_quotes: bool
) -> Iterator[tuple]:
    """Assemble a split's lines into records and fragments, yielding `(texts, is_start, is_end)`."""
    pending_lines = pa.array([], pa.string())
    is_start = not in_quotes
    for batch in batches:
        quote_parity = (np.cumsum(batch["odd"].to_numpy()) + in_quotes) % 2
        offsets = np.append(
            0, np.flatnonzero(quote_parity == 0) + len(pending_lines) + 1
        ).astype(np.int32)
        lines = pa.concat_arrays([pending_lines, batch["line"]])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        pending_lines = lines[offsets[-1] :]
        in_quotes = quote_parity[-1]
        if len(texts) and not is_start:
            yield texts[:1], False, True
            texts, is_start = texts[1:], True
        yield texts, True, True
    if len(pending_lines):
        yield pa.array(["\n".join(pending_lines.to_pylist())]), is_start, False


def _joined(lines_with_state: DataFrame, whole: bool) -> DataFrame:
    """Return the `text` of records contained in one split if `whole`, else of boundary fragments.

    `is_start` marks text that begins a record, and `is_header` marks the first text in a file.
    """

    def assemble_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start, in_quotes), split_batches in groupby(
            _slice_batches_by_split(batches), lambda pair: pair[0]
        ):
            n_seen = 0
            for texts, is_start, is_end in _iter_fragments(
                (batch for _, batch in split_batches), in_quotes
            ):
                if (is_start and is_end) == whole:
                    constants = {"file": file, "start": start, "is_start": is_start}
                    columns = {
                        name: pa.repeat(value, len(texts))
                        for name, value in constants.items()
                    }
                    is_header = np.arange(len(texts)) + n_seen + start == 0
                    yield pa.record_batch(
                        {**columns, "is_header": is_header, "text": texts}
                    )
                n_seen += len(texts)

    schema = (
        "file string, start bigint, is_start boolean, is_header boolean, text string"
    )
    return lines_with_state.mapInArrow(assemble_lines, schema)


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("start", "is_start")
    text = array_join(sort_array(collect_list(struct("start", "text")))["text"], "\n")
    return (
        fragments.withColumn("record_no", count_if("is_start").over(file_window))
        .groupBy("file", "record_no")
        .agg(bool_or("is_header").alias("is_header"), text.alias("text"))
        .drop("record_no")
    )


def _parse_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _parse_columns(records: DataFrame, header: str) -> DataFrame:
    [column_names] = csv.reader([header])
    text, fields = col("text"), col("fields")

    def raise_parse_error(message: str) -> Column:
        return raise_error(
            concat_text(col("file"), message, left(text, lit(_QUOTED_CHARS)))
        )

    is_fully_parsed = octet_length(array_join(fields, ",")) == octet_length(text)
    is_data_row = (
        when(
            col("is_header") & (text != header),
            raise_parse_error(" has another header: "),
        )
        .when(col("is_header") | (text == ""), False)
        .when((size(fields) == len(column_names)) & is_fully_parsed, True)
        .otherwise(raise_parse_error(" has a malformed record: "))
    )
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    extracted_fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN))
    return (
        records.withColumn("text", text_without_cr)
        .withColumn("fields", explode(array(extracted_fields)))
        .where(is_data_row)
        .select(
            *(
                _parse_field(fields[column_names.index(name)]).alias(name)
                for name in dict.fromkeys(column_names)
            )
        )
    )


def read_csv_in_splits(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read UTF-8 CSV files into string columns named by their shared header.

    Lines end in LF or CRLF, and blank lines between records are skipped. An empty field is null
    unless it is quoted. The read fails on a record with a stray quote or the wrong number of
    fields, and on a file with a mismatched header. A compressed file is read as a single split.

    Every pass must use the same split boundaries, so the result is bound to a cloned session with
    a fixed split size. Write it out before combining it with other tables.
    """
    size_config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    )
    lines = _read_lines(
        clone_session(spark, dict.fromkeys(size_config_keys, split_bytes)), path
    )
    first_row = lines.where("start = 0").first()
    if first_row is None or not (header := first_row.line.removesuffix("\r")):
        raise InputError(f"{path} has no header")
    lines_with_state = lines.join(
        broadcast(_compute_split_quote_state(lines)), _split_key() == col("key")
    ).drop("key")
    complete_records = _joined(lines_with_state, whole=True).drop("start", "is_start")
    return _parse_columns(
        complete_records.unionByName(
            _reassemble_records(_joined(lines_with_state, whole=False))
        ),
        header,
    )
