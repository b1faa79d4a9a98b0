"""Parse CSV content stored in a string column.

``from_csv`` parses a single record and does not expose its cell count. Input files contain many
records, with line breaks inside cells, and their layout can only be inferred from the cell count,
so they are split with regular expressions. These never backtrack, so matching takes linear time
and constant stack space for input of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from commitsift.functions.text import empty_to_null

# A quote is special only at the start of a cell, and an unclosed quote extends to the end of the
# text. A CR ends a record only when followed by an LF.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?[^,]*'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_TEXT}"?|"|\r(?!\n))++'

# Building blocks for whole-record regexes: an arbitrary cell, and a cell containing a count.
ANY_CELL = f"(?>{_CELL})"
COUNT_PATTERN = "[0-9]{1,18}"


def records(text: Column | str) -> Column:
    """Split CSV text into records, dropping line endings and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column | str) -> Column:
    """Return the first record of CSV text without splitting the rest."""
    return regexp_extract(text, _RECORD, 0)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether newline-terminated CSV text has an unclosed quoted cell."""
    return ~text.rlike(rf'\A(?:[^"]+|(?<![^,\n])"{_QUOTED_TEXT}"|(?<=[^,\n])")*+\z')


def _unquote(raw: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
    unescaped = replace(regexp_extract(raw, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(raw, pattern, 2))
    return when(raw.startswith('"'), unquoted).otherwise(raw)


def cells(record: Column) -> Column:
    """Split a record into unquoted cells, preserving whitespace."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def first_cell(record: Column) -> Column:
    """Return the first cell of a record without splitting the rest."""
    return _unquote(regexp_extract(record, rf"\A{_CELL}", 0))


def cell(record_cells: Column | str, index: Column | int) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or missing."""
    return empty_to_null(get(record_cells, index))


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint; any other input, including signs or spaces, yields null."""
    return when(text.rlike(rf"\A{COUNT_PATTERN}\z"), text.try_cast("bigint"))


def cell_bytes(text: Column) -> Column:
    """Return the UTF-8 byte size of a string as a CSV cell, including any required quoting."""
    is_plain = text.rlike(r'\A(?>[^",\r\n]*)\z')
    quoted_size = octet_length(replace(text, lit('"'), lit('""'))) + 2
    return when(is_plain, octet_length(text)).otherwise(quoted_size)
