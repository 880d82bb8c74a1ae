"""Column expressions for splitting delimited lines into fields.

Spark's CSV reader pads short lines, truncates long ones and skips blank ones. Jobs that must
account for every input line use these expressions instead, which preserve the actual field count.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_fields(line: Column | str, separator: str) -> Column:
    """Split on every separator, treating quotes as literal characters."""
    return F.split(line, re.escape(separator))


def quoted_fields(line: Column, separator: str) -> Column:
    r"""Split on separators outside quoted fields, and unquote the quoted fields.

    A quoted field starts and ends with ``"``; inside it the separator is literal and ``\"`` is an
    escaped quote. Quotes in unquoted fields are literal.
    """
    escaped_sep = re.escape(separator)
    # Java matches possessive quantifiers without recursion, so many quotes cannot overflow the stack.
    field_pattern = (
        rf'("(?:[^"]++|(?<=\\)"|"(?!{escaped_sep}))*+"|[^{escaped_sep}]*+){escaped_sep}'
    )
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields(line, separator)
    )


def _unquote(field: Column) -> Column:
    inner_length = F.length(field) - 2
    is_quoted = field.startswith('"') & field.endswith('"') & (inner_length >= 0)
    inner = F.substring(field, 2, inner_length)
    return F.when(is_quoted, F.replace(inner, F.lit(r"\""), F.lit('"'))).otherwise(
        field
    )


def fields_to_columns(fields_col: str, column_names: Sequence[str]) -> list[Column]:
    """Extract an array's leading elements as named columns. Empty or missing ones become null."""
    return [
        F.expr(f"nullif(get({fields_col}, {position}), '') AS {name}")
        for position, name in enumerate(column_names)
    ]
