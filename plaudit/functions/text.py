"""Column expressions for decoding and tokenizing review text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java compiles an enumerated character class to one table lookup, but a class of ranges to a chain
# of comparisons. Enumerating the characters makes these two hot patterns about ten times faster.
_ALPHANUMERIC = string.ascii_letters + string.digits
_NON_BASE64_PATTERN = f"[^{_ALPHANUMERIC}+/=]"
_NON_WORD_PATTERN = f"[^{_ALPHANUMERIC}_ ]"


def decode_base64(encoded: Column | str) -> Column:
    """Decode MIME base64, ignoring non-base64 characters. A malformed final group yields null."""
    return F.try_to_binary(
        F.regexp_replace(encoded, _NON_BASE64_PATTERN, ""), F.lit("base64")
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def words(text: Column | str) -> Column:
    """Tokenize text into normalized words, in order. Null input yields an empty array.

    U+0020 is the only delimiter. All other characters outside ``A-Za-z0-9_`` are removed, so words
    separated only by a line break are concatenated. Removal happens before lowercasing, which would
    otherwise turn the Kelvin sign into a ``k``.
    """
    cleaned = F.lower(
        F.regexp_replace(F.coalesce(text, F.lit("")), _NON_WORD_PATTERN, "")
    )
    return F.array_remove(F.split(cleaned, " "), "")


def is_valid_token(term: Column) -> Column:
    """Return whether ``term`` is a token that ``words`` can produce."""
    return term.rlike(r"\A[a-z0-9_]+\z")
