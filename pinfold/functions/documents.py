"""Parse a column of whole CSV documents into arrays of records.

A malformed document parses to null, so one bad file does not fail the job.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    forall,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from pinfold.functions.binding import let
from pinfold.functions.text import strip_bom

# RFC 4180 grammar as regexes. Possessive quantifiers keep matching linear for fields of any length.
_FIELD = r'(?:(?:"[^"]*")++|(?!")(?:[^,\r\n]+|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"\r?\n|\z"
_RECORD_OR_REMAINDER = rf"(?!{_LINE_END})(?:{_RECORD}(?={_LINE_END})|(?s:.++))"


def csv_rows(text: Column, columns: Mapping[str, str]) -> Column:
    """Parse a CSV document into an array of structs; ``columns`` maps field names to header names.

    Columns missing from the header are null, and fields missing from a short record are empty.
    Empty lines are skipped. An unclosed quote, text after a closing quote, a duplicate header
    name or a record longer than the header makes the document malformed. (``from_csv`` parses
    only one record, and accepts all of these.)
    """
    return let(
        _split_csv(strip_bom(text)), lambda rows: _map_fields_by_header(rows, columns)
    )


def _split_csv(text: Column) -> Column:
    """Split CSV text into a field array per record, header included; null if quoting is invalid."""

    def split_fields(line: Column) -> Column:
        raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
        return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
            split(line, ",")
        )

    def parse_lines(lines: Column) -> Column:
        # The first malformed record consumes the remaining text, so only the last needs validating.
        last_line = coalesce(try_element_at(lines, lit(-1)), lit(""))
        return when(last_line.rlike(rf"\A{_RECORD}\z"), transform(lines, split_fields))

    return let(regexp_extract_all(text, lit(_RECORD_OR_REMAINDER), 0), parse_lines)


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _map_fields_by_header(rows: Column, columns: Mapping[str, str]) -> Column:
    header = coalesce(get(rows, 0), array())
    records = F.slice(rows, 2, size(rows))
    num_columns = size(header)

    def to_structs(positions: Column) -> Column:
        def get_field(record: Column, position: Column) -> Column:
            return when(position > 0, coalesce(get(record, position - 1), lit("")))

        def to_struct(record: Column) -> Column:
            indexed_names = enumerate(columns)
            return struct(
                *[
                    get_field(record, positions[i]).alias(name)
                    for i, name in indexed_names
                ]
            )

        return transform(records, to_struct)

    header_positions = array(
        *[
            array_position(header, header_name).cast("int")
            for header_name in columns.values()
        ]
    )
    has_unique_names = size(array_distinct(header)) == num_columns
    has_no_extra_fields = forall(rows, lambda record: size(record) <= num_columns)
    return when(
        has_unique_names & has_no_extra_fields, let(header_positions, to_structs)
    )
