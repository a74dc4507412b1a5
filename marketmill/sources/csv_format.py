"""Strict CSV parsing for the raw files, implemented as column expressions.

Cells are comma-separated and either contain no double quotes or are fully quoted, with embedded
quotes escaped by doubling. Whitespace is not trimmed. Columns are matched by header name per file.

Spark's CSV reader matches columns by position, tolerates malformed quoting and supports only one
null marker, so it would accept files that must be rejected.

Parsing has three steps: `check_headers` on one row per file, `split_records` on the records,
and `bind_cells` on the join of the two. The files may belong to any mix of datasets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    get,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from marketmill.datasets import BIGINT, DOUBLE, STRING, TIMESTAMP, Dataset
from marketmill.functions.times import parse_iso_date, parse_time

# Strings that spreadsheet and DataFrame tools write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers match in constant stack space, regardless of cell length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_FIRST_LINE_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_LAST_LINE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_CELL_PATTERN})*+\r?\z'
_DOUBLE_PATTERN = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"
_BIGINT_PATTERN = r"\A[-+]?[0-9]++(?:\.0*+)?\z"

# Sentinel cell index for record-level parse errors.
_WHOLE_RECORD_INDEX = -1


@dataclass(frozen=True)
class Dialect:
    """Options for parsing cells into typed values."""

    null_markers: Sequence[str] = NULL_MARKERS
    fractional_seconds: bool = False
    # Whether timestamp columns accept date-only values, which are parsed as midnight.
    bare_dates: bool = False


# Files from external source systems.
SOURCE_DIALECT = Dialect()
# Files written by `write_csv`: only empty cells are null, and timestamps keep their microseconds.
LOSSLESS_DIALECT = Dialect(null_markers=("",), fractional_seconds=True)


def is_blank(record_column: str) -> Column:
    return col(record_column).isin("", "\r")


def may_start_multiline_record(line_column: str) -> Column:
    """Check whether the line could start a record with a line break in a quoted cell."""
    return col(line_column).rlike(_FIRST_LINE_PATTERN)


def may_end_multiline_record(line_column: str) -> Column:
    """Check whether the line could end a record with a line break in a quoted cell."""
    return col(line_column).rlike(_LAST_LINE_PATTERN)


def check_headers(headers: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Validate each file's `header_text` against the columns declared for its `dataset`.

    Adds `missing_count`, `extra_count` and a `header_fault` error message (null if both are 0).
    Also adds two arrays in schema order: each column's zero-based index in the file
    (`positions`) and its name as it appears in the header (`names`).
    """
    name_corrections = [
        pair for dataset in datasets for pair in dataset.corrected_names.items()
    ]

    def to_declared_name(name: Column) -> Column:
        return coalesce(
            *(when(name == corrected, raw) for raw, corrected in name_corrections), name
        )

    def find_position(name: Column) -> Column:
        return (array_position("_spelt", name) - 1).cast("int")

    declared_columns = _declared_columns(datasets)
    missing_count = size("_missing")
    extra_count = size("_header") - (size("positions") - missing_count)
    error_message = format_string(
        "wrong columns: [%s] missing and %d extra",
        array_join("_missing", ", "),
        extra_count,
    )
    match_columns = {
        "_missing": array_except(declared_columns, "_spelt"),
        "positions": transform(declared_columns, find_position),
    }
    result_columns = {
        "names": transform("positions", lambda position: get("_header", position)),
        "missing_count": missing_count,
        "extra_count": extra_count,
        "header_fault": when(missing_count + extra_count > 0, error_message),
    }
    return (
        headers.withColumn(
            "_header", regexp_replace("header_text", r"\A\x{feff}|\r\z", "")
        )
        .withColumn("_header", coalesce(_split_cells(col("_header")), array()))
        .withColumn("_spelt", transform("_header", to_declared_name))
        .withColumns(match_columns)
        .withColumns(result_columns)
        .drop("_header", "_spelt", "_missing")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Drop blank records and add `pieces`, an array of unquoted cells in file order.

    `pieces` is null for records with malformed quoting.
    """
    text = col("record_text")
    without_carriage_return = when(text.endswith("\r"), left(text, length(text) - 1))
    return (
        records.filter(~is_blank("record_text"))
        .withColumn("pieces", without_carriage_return.otherwise(text))
        .withColumn("pieces", _split_cells(col("pieces")))
    )


def cell_names(datasets: Sequence[Dataset]) -> list[str]:
    """Return the names of the cell columns added by `bind_cells`."""
    return [
        f"cell_{index}"
        for index in range(max(len(dataset.columns) for dataset in datasets))
    ]


def bind_cells(
    records: DataFrame, datasets: Sequence[Dataset], dialect: Dialect = SOURCE_DIALECT
) -> DataFrame:
    """Map each record's `pieces` to schema order using its file's header, which must be valid.

    Adds the `cell_names` columns, with null markers converted to null, and `is_malformed`.
    """
    names = cell_names(datasets)
    null_markers_sql = ", ".join(map(repr, dialect.null_markers))
    raw_cells = {
        name: expr(f"get(pieces, get(positions, {index}))")
        for index, name in enumerate(names)
    }
    cells = {
        name: expr(f"if({name} IN ({null_markers_sql}), NULL, {name})")
        for name in names
    }
    is_malformed = isnull("pieces") | (size("pieces") > size("positions"))
    return records.withColumns({**raw_cells, "is_malformed": is_malformed}).withColumns(
        cells
    )


def typed_columns(dataset: Dataset) -> list[Column]:
    """Return expressions casting bound cells to the dataset's schema, assuming no parse errors."""
    column_mapping = zip(cell_names([dataset]), dataset.columns.items(), strict=True)
    return [
        _cast_cell(col(cell), data_type).alias(name)
        for cell, (name, data_type) in column_mapping
    ]


def with_first_parse_error(
    bound_records: DataFrame, dataset: Dataset, dialect: Dialect
) -> DataFrame:
    """Add the `cell_index` and `cell_text` of each record's first parse error, if any."""
    return _with_parse_error(
        bound_records, [dataset], coalesce(*_build_cell_checks([dataset], dialect, {}))
    )


def list_parse_errors(
    bound_records: DataFrame,
    datasets: Sequence[Dataset],
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per malformed record or type mismatch, with its `cell_index` and `cell_text`.

    String columns always pass, unless `type_overrides` specifies a stricter type to check.
    """
    error_index = explode(
        array(*_build_cell_checks(datasets, SOURCE_DIALECT, type_overrides or {}))
    )
    # The cells of a malformed record are unreliable, so report only its record-level error.
    is_reportable = (col("cell_index") == _WHOLE_RECORD_INDEX) == col("is_malformed")
    return _with_parse_error(bound_records, datasets, error_index).filter(is_reportable)


def format_parse_error() -> Column:
    """Return the row's parse error message, or null if none. Requires the header's `names` column."""
    index = col("cell_index")
    type_error = format_string(
        "unreadable value '%s' in %s", "cell_text", get("names", index)
    )
    return when(index == _WHOLE_RECORD_INDEX, "malformed record").when(
        index.isNotNull(), type_error
    )


def _with_parse_error(
    bound_records: DataFrame, datasets: Sequence[Dataset], error_index: Column
) -> DataFrame:
    text = get(array(*cell_names(datasets)), "cell_index")
    return bound_records.withColumn("cell_index", error_index).withColumn(
        "cell_text", text
    )


def _build_cell_checks(
    datasets: Sequence[Dataset], dialect: Dialect, type_overrides: Mapping[str, str]
) -> list[Column]:
    """Build one expression per check, evaluating to the cell index on failure and null otherwise.

    Datasets with the same type at the same column index share a check.
    """
    datasets_by_check = defaultdict(list)
    for dataset in datasets:
        for index, (name, data_type) in enumerate(dataset.columns.items()):
            datasets_by_check[index, type_overrides.get(name, data_type)].append(
                dataset.name
            )
    checks = [when(col("is_malformed"), _WHOLE_RECORD_INDEX)]
    for (index, data_type), dataset_names in sorted(datasets_by_check.items()):
        if data_type != STRING:
            cell = col(cell_names(datasets)[index])
            should_check = col("dataset").isin(dataset_names) & cell.isNotNull()
            checks.append(
                when(should_check & ~_matches_type(cell, data_type, dialect), index)
            )
    return checks


def _matches_type(text: Column, data_type: str, dialect: Dialect) -> Column:
    if data_type == DOUBLE:
        return text.rlike(_DOUBLE_PATTERN)
    if data_type == BIGINT:
        return text.rlike(_BIGINT_PATTERN) & _cast_cell(text, BIGINT).isNotNull()
    if data_type == TIMESTAMP:
        is_timestamp = parse_time(text, dialect.fractional_seconds).isNotNull()
        return (
            is_timestamp | parse_iso_date(text).isNotNull()
            if dialect.bare_dates
            else is_timestamp
        )
    raise ValueError(f"CSV cells cannot hold {data_type}")


def _cast_cell(text: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`, accepting values such as `2.0` as integers."""
    return (substring_index(text, ".", 1) if data_type == BIGINT else text).try_cast(
        data_type
    )


def _declared_columns(datasets: Sequence[Dataset]) -> Column:
    """Return the array of column names declared for the row's `dataset`."""
    column_lists = (
        when(col("dataset") == dataset.name, ",".join(dataset.columns))
        for dataset in datasets
    )
    return split(coalesce(*column_lists), ",")


def _split_cells(record: Column) -> Column:
    """Split a record into unquoted cells, or return null if its quoting is malformed."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"))
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), transform(raw_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    inner_text = substr(cell, lit(2), length(cell) - 2)
    return when(
        cell.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(cell)
