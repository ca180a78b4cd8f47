"""Extract and split CSV headers, and normalise them into valid column names."""

import re
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

_WORD_PATTERN = "[A-Za-z0-9]+"
_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'
# Match Spark's CSV reader: a line containing only spaces and control characters is blank.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


def normalise_header(header: str) -> str:
    """Lowercase a header's ASCII words and join them with underscores.

    `Storage (Mm³)` becomes `storage_mm3`. A leading underscore marks a lineage column and is kept.
    """
    words = re.findall(_WORD_PATTERN, header.replace("³", "3"))
    name = "_".join(words).lower()
    return f"_{name}" if header.startswith("_") else name


def normalise_headers(headers: Sequence[str]) -> list[str]:
    """Apply `normalise_header` to each header. Raise ValueError if the resulting names collide."""
    names = [normalise_header(header) for header in headers]
    name_counts = Counter(names)
    collisions = [
        header for header, name in zip(headers, names) if name_counts[name] > 1
    ]
    if collisions:
        raise ValueError(f"Headers {collisions} collide once they are made table-safe")
    return names


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so that non-ASCII letters never map to a-z."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_header_expr(header: Column) -> Column:
    """Apply the `normalise_header` rules to a column of headers, e.g. to audit many files."""
    lowered = ascii_lower(translate(header, "³", "3"))
    name = array_join(regexp_extract_all(lowered, lit(_WORD_PATTERN), 0), "_")
    return concat(regexp_extract(header, "^_?", 0), name)


def strip_bom(text: Column | str) -> Column:
    """Remove the leading byte order mark, if present."""
    return regexp_replace(text, r"^\x{FEFF}", "")


def first_line(text: Column, skip_blank: bool = False) -> Column:
    """Return the first line without its line ending, optionally skipping blank lines."""
    pattern = rf"[^\n]*{_NON_BLANK_PATTERN}[^\n]*" if skip_blank else r"[^\n]*"
    return regexp_replace(regexp_extract(text, pattern, 0), r"\r\z", "")


def count_non_blank_lines(text: Column) -> Column:
    """Count the lines that a CSV reader would not skip as blank."""
    return regexp_count(text, lit(rf"{_NON_BLANK_PATTERN}[^\n]*"))


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving commas inside double quotes."""

    def unquote(field: Column) -> Column:
        quoted_pattern = r'(?s)^"(.*)"\z'
        unescaped = replace(
            regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"')
        )
        return when(field.rlike(quoted_pattern), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1), unquote
    )
