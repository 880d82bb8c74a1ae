"""Format-preserving pseudonymization of PII, using only Spark expressions.

Each value is matched by a regex, validated, and encoded as an array of mixed-radix symbols. A keyed
Feistel network permutes the symbols, which are then rendered in the value's original layout. Card
numbers and dates therefore stay valid, equal values get the same pseudonym across documents and
layouts, distinct values never collide, and the mapping is reversible with the key.

The job is a single projection, with no lookup table and no shuffle.
"""

import hashlib
import json
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 10

_FIRST_YEAR, _LAST_YEAR = 1900, 2099

# The first of the 49 leap years in that range, and the ``_month_day_classes`` code for February 29.
_FIRST_LEAP_YEAR, _LEAP_DAY = 1904, 229

# The smallest value and the number of values for octets of one, two and three digits.
_OCTET_FIRSTS = (0, 10, 100)
_OCTET_COUNTS = (10, 90, 156)

# Number boundaries: no adjacent word character, and no dot connecting it to another digit.
_NUMBER_START = rf"(?=[{string.digits}+(])(?<!\w)(?<![0-9]\.)"
_NUMBER_END = r"(?!\w|\.[0-9])"

_NAME_CHAR = r"[\p{L}\p{M}\p{Nd}]"

# Thai, Lao, kana and ideographs are written without spaces, so a name ends at a boundary between
# these and other scripts.
_UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u3000-\u9fff\U00020000-\U0003ffff"
_UNSPACED_NAME_CHAR = f"[[{_UNSPACED_SCRIPT_RANGES}]&&{_NAME_CHAR}]"

# Java's regex engine checks listed characters with one table lookup, but checks ranges one by one.
_DOMAIN_LABEL_CHAR = rf"[{string.ascii_letters}{string.digits}\-[[^\x00-\x7f{_UNSPACED_SCRIPT_RANGES}]&&{_NAME_CHAR}]]"
_EMAIL_LOCAL_PART_CHAR = f"[{_DOMAIN_LABEL_CHAR}_.%+]"

# Each character is replaced by one from the same aligned block of this many code points.
_UNICODE_BLOCK_SIZE = 128


@dataclass(frozen=True)
class PiiFormat:
    """Rules for matching, validating, encoding and rendering one type of PII.

    The ``shape`` regex depends only on which characters are digits or letters, so it matches a
    pseudonym just as it matched the original value. It is tried only where ``opening`` matches, and
    may be skipped for text that does not contain ``marker``. ``write`` renders the permuted symbols
    in the layout of the original value.
    """

    kind: str
    shape: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    opening: str = _NUMBER_START
    marker: str = ""


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_ints(value: Column, pattern: str = "[0-9]") -> Column:
    return _extract_all(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` with ``replacements``, in order."""
    segments = F.zip_with(
        F.split(value, pattern),
        replacements,
        lambda unmatched, replacement: F.concat_ws(
            "", unmatched, replacement.cast("string")
        ),
    )
    return F.array_join(segments, "")


def _digit_format(
    kind: str, shape: str, is_valid: Callable, digit_pattern: str, write=None
) -> PiiFormat:
    """Build a numeric format that permutes the digits matching ``digit_pattern``."""
    return PiiFormat(
        kind,
        f"(?:{shape}){_NUMBER_END}",
        is_valid,
        lambda value: _extract_ints(value, digit_pattern),
        lambda value: F.array_repeat(
            F.lit(10), F.size(_extract_all(value, digit_pattern))
        ),
        write or (lambda value, digits: _replace_matches(value, digit_pattern, digits)),
    )


def _luhn_remainder(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _render_card(value: Column, digits: Column) -> Column:
    """Render a card number with a check digit that preserves the original Luhn remainder."""
    payload_remainder = _luhn_remainder(F.array_append(digits, 0))
    check_digit = F.pmod(
        _luhn_remainder(_extract_ints(value)) - payload_remainder, F.lit(10)
    )
    return _replace_matches(value, "[0-9]", F.array_append(digits, check_digit))


def _card_format(kind: str, is_valid: Callable[[Column], Column]) -> PiiFormat:
    shape = (
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
    )
    return _digit_format(
        kind,
        shape,
        lambda value: is_valid(_extract_ints(value)),
        "[0-9](?!$)",
        _render_card,
    )


def _month_day_classes() -> list[list[int]]:
    """Group the days of a year into equivalence classes, encoded as ``100 * smaller + larger``.

    Here ``smaller`` and ``larger`` are the month and day in sorted order. A class determines which
    of them has two digits, whether they are equal, and whether both could be the month. Days are
    permuted within their class, so they stay valid in the same layouts and field orders.
    """
    classes = defaultdict(set)
    for offset in range(366):
        day = date(_FIRST_LEAP_YEAR, 1, 1) + timedelta(offset)
        low, high = sorted([day.month, day.day])
        code = 100 * low + high
        classes[low > 9, high > 9, high > 12, low == high, code == _LEAP_DAY].add(code)
    return [sorted(codes) for codes in classes.values()]


class _ParsedDate:
    """A date parsed as year-month-day, or as month and day in either order followed by the year."""

    def __init__(self, value: Column, year_first: bool):
        self._value, self._year_first = value, year_first
        fields = _extract_ints(value, "[0-9]+")
        self._year, first, second = (
            fields[i] for i in ((0, 1, 2) if year_first else (2, 0, 1))
        )
        low = F.least(first, second)
        high = F.greatest(first, second)
        self._month_and_day = (first, second) if year_first else (low, high)
        self._ascends = first <= second
        self._code = 100 * low + high
        classes = F.from_json(
            F.lit(json.dumps(_month_day_classes())), "array<array<int>>"
        )
        self._class = F.filter(
            classes, lambda codes: F.array_contains(codes, self._code)
        )[0]
        # The first year containing this day, the interval between such years, and two radices
        # whose product is the number of such years.
        self._first_year, self._step, *self._year_radices = (
            F.when(self._code == _LEAP_DAY, leap).otherwise(regular)
            for leap, regular in zip(
                (_FIRST_LEAP_YEAR, 4, 7, 7), (_FIRST_YEAR, 1, 10, 20)
            )
        )

    def is_valid(self) -> Column:
        is_calendar_date = (
            F.concat_ws("-", self._year, *self._month_and_day)
            .try_cast("date")
            .isNotNull()
        )
        return is_calendar_date & self._year.between(_FIRST_YEAR, _LAST_YEAR)

    def symbols(self) -> Column:
        year_index = (self._year - self._first_year) / self._step
        radix = self._year_radices[0]
        day_index = F.array_position(self._class, self._code) - 1
        return F.array(year_index % radix, year_index / radix, day_index).cast(
            "array<int>"
        )

    def radices(self) -> Column:
        return F.array(*self._year_radices, F.size(self._class))

    def write(self, symbols: Column) -> Column:
        year_index = symbols[1] * self._year_radices[0] + symbols[0]
        year = F.array(self._first_year + self._step * year_index)
        code = self._class[symbols[2]]
        sorted_pair = F.array((code / 100).cast("int"), code % 100)
        month_day = _bind_once(
            sorted_pair,
            lambda pair: F.when(self._ascends, pair).otherwise(F.reverse(pair)),
        )
        padded = F.zip_with(
            (
                F.concat(year, month_day)
                if self._year_first
                else F.concat(month_day, year)
            ),
            _extract_all(self._value, "[0-9]+"),
            lambda new, old: F.lpad(new.cast("string"), F.length(old), "0"),
        )
        return _replace_matches(self._value, "[0-9]+", padded)


def _date_format(year_first: bool) -> PiiFormat:
    fields = ["[0-9]{4}", "[0-9]{1,2}", "[0-9]{1,2}"][:: 1 if year_first else -1]
    shape = "|".join(separator.join(fields) for separator in ("-", "/", r"\."))
    return PiiFormat(
        "date",
        f"(?:{shape})(?:(?=T[0-9])|{_NUMBER_END})",
        lambda value: _ParsedDate(value, year_first).is_valid(),
        lambda value: _ParsedDate(value, year_first).symbols(),
        lambda value: _ParsedDate(value, year_first).radices(),
        lambda value, symbols: _ParsedDate(value, year_first).write(symbols),
    )


def _lookup_by_octet_width(value: Column, table: Sequence[int]) -> Column:
    return F.transform(
        _extract_all(value, "[0-9]+"),
        lambda octet: F.lit(list(table))[F.length(octet) - 1],
    )


def _ssn_symbols(value: Column) -> Column:
    area, group, serial = (_extract_ints(value, "[0-9]+")[i] for i in range(3))
    return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)


def _render_ssn(_: Column, parts: Column) -> Column:
    area = parts[0] + 1 + (parts[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, parts[1] + 1, parts[2] + 1)


def _character_kind(character: Column) -> Column:
    """Classify a character. A letter is ``small`` or ``capital`` only if its case round-trips."""
    lower = F.lower(character)
    upper = F.upper(character)
    return (
        F.when(character.rlike(r"\p{M}"), "mark")
        .when(character.rlike(r"\p{Nd}"), "digit")
        .when(~character.rlike(r"\p{L}"), "other")
        .when((upper != character) & (F.lower(upper) == character), "small")
        .when((lower != character) & (F.upper(lower) == character), "capital")
        .when(character.rlike(r"\p{Ll}"), "lone small")
        .when(character.rlike(r"\p{Lu}"), "lone capital")
        .otherwise("caseless")
    )


def _alphabet(character: Column) -> Column:
    """Return the characters of the same kind in the same code point block as ``character``.

    Uppercase letters are ordered by their lowercase counterparts.
    """

    def same_kind_chars(reference: Column) -> Column:
        block_start = F.ascii(reference) - F.ascii(reference) % _UNICODE_BLOCK_SIZE
        block = F.transform(
            F.sequence(block_start, block_start + _UNICODE_BLOCK_SIZE - 1),
            lambda code_point: F.decode(
                F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"
            ),
        )
        return _bind_once(
            _character_kind(reference),
            lambda kind: F.array_join(
                F.filter(block, lambda char: _character_kind(char) == kind), ""
            ),
        )

    return (
        F.when(character <= "9", string.digits)
        .when(character <= "Z", string.ascii_uppercase)
        .when(character <= "z", string.ascii_lowercase)
        .when(
            _character_kind(character) == "capital",
            F.upper(same_kind_chars(F.lower(character))),
        )
        .otherwise(same_kind_chars(character))
    )


def _local_part_positions(value: Column) -> Column:
    """Return the ``alphabet``, ``symbol`` and ``radix`` of each name character before the ``@``."""

    def encode_char(character: Column, alphabet: Column) -> Column:
        symbol = F.instr(alphabet, character) - 1
        return F.struct(
            alphabet.alias("alphabet"),
            symbol.alias("symbol"),
            F.length(alphabet).alias("radix"),
        )

    characters = _extract_all(F.substring_index(value, "@", 1), _NAME_CHAR)
    return F.transform(
        characters,
        lambda char: _bind_once(
            _alphabet(char), lambda alphabet: encode_char(char, alphabet)
        ),
    )


def _render_email(value: Column, symbols: Column) -> Column:
    alphabets = _local_part_positions(value)["alphabet"]
    characters = F.zip_with(
        alphabets,
        symbols,
        lambda alphabet, symbol: F.substring(alphabet, symbol + 1, 1),
    )
    local_part = _replace_matches(
        F.substring_index(value, "@", 1), _NAME_CHAR, characters
    )
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


def _add_elementwise(left: Column, right: Column, sign: int = 1) -> Column:
    return F.zip_with(left, right, lambda x, y: x + sign * y)


_DOMAIN_LABEL_PATTERN = f"(?:{_DOMAIN_LABEL_CHAR}++|{_UNSPACED_NAME_CHAR}++)"
_LOCAL_PART_PATTERN = "|".join(
    f"(?<!{char_class}){char_class}++"
    for char_class in (_EMAIL_LOCAL_PART_CHAR, _UNSPACED_NAME_CHAR)
)

EMAIL = PiiFormat(
    "email",
    rf"(?:{_LOCAL_PART_PATTERN})@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
    lambda value: value.rlike(r"^[_.%+-]*+[^@]++@.*\.\p{L}[^.]"),
    lambda value: _local_part_positions(value)["symbol"],
    lambda value: _local_part_positions(value)["radix"],
    _render_email,
    opening="",
    marker="@",
)
CARD = _card_format("card", lambda digits: _luhn_remainder(digits) == 0)

# Sixteen digits that fail the Luhn check: an account number, or a mistyped card number.
ACCOUNT = _card_format(
    "account", lambda digits: (F.size(digits) == 16) & (_luhn_remainder(digits) != 0)
)
SOCIAL_SECURITY = PiiFormat(
    "social_security",
    "[0-9]{3}-[0-9]{2}-[0-9]{4}" + _NUMBER_END,
    lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    _ssn_symbols,
    lambda _: F.lit([898, 99, 9999]),
    _render_ssn,
)
IP_ADDRESS = PiiFormat(
    "ip_address",
    r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + _NUMBER_END,
    lambda value: value.rlike(
        r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}$"
    ),
    lambda value: _add_elementwise(
        _extract_ints(value, "[0-9]+"), _lookup_by_octet_width(value, _OCTET_FIRSTS), -1
    ),
    lambda value: _lookup_by_octet_width(value, _OCTET_COUNTS),
    lambda value, symbols: _replace_matches(
        value,
        "[0-9]+",
        _add_elementwise(symbols, _lookup_by_octet_width(value, _OCTET_FIRSTS)),
    ),
)

# Only the last ten digits are permuted, so a number maps the same with or without its country code.
PHONE = _digit_format(
    "phone",
    r"(?:\+[0-9]{1,3}[ .-]?|[0-9][.-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9](?:[ .-]?[0-9]){7,14}",
    lambda value: F.size(_extract_ints(value)).between(8, 15),
    r"(?<!\+)[0-9](?=(?:[^0-9]*[0-9]){0,9}$)",
)
DATES = (_date_format(year_first=True), _date_format(year_first=False))
FORMATS = (EMAIL, CARD, ACCOUNT, SOCIAL_SECURITY, IP_ADDRESS, PHONE, *DATES)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` and add a ``replaced`` column, keeping all rows and columns.

    ``replaced`` lists each replacement's ``kind`` and new ``value``, and overwrites any input
    column of that name. Text length is preserved, and values that fail validation, such as a date
    with month 13, are left unchanged. Null and empty texts pass through with an empty list. Texts
    of any length are searched in full, duplicate rows produce duplicate results, and empty input
    returns no rows.

    For email addresses of any length, the part before the ``@`` is permuted, preserving each
    character's script and case. The alphabets come from the JVM, so depseudonymize with the same
    Unicode version. Dates keep their field widths. If a date is valid both day-first and
    month-first, so is its pseudonym, and both interpretations map consistently.

    A digest of ``key`` appears in the query plan, so protect event logs as you would the key.
    """
    return _replace_pii(docs, key, formats, direction=1)


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and formats."""
    return _replace_pii(docs, key, formats, direction=-1)


def feistel_permute(
    symbols: Column, radices: Column, tweak: Column, key: str, direction: int
) -> Column:
    """Permute an array of mixed-radix symbols, or invert the permutation if ``direction`` is -1.

    The Feistel halves are the even and odd positions. Each round adds a keyed SHA-256 of one half
    to the other, symbol by symbol and modulo its radix, so the output stays within the domain and
    no cycle walking is needed.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
        inputs = (part.cast("string") for part in (radices, round_index, fixed_half))
        message = F.concat_ws("|", key_digest, tweak, *inputs)

        def shift_symbol(round_digest: Column, symbol: Column, i: Column) -> Column:
            digest = F.sha2(F.concat(round_digest, i.cast("string")), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") * direction
            shifted = F.pmod(symbol + shift, radices[i]).cast("int")
            return F.when(i % 2 == round_index % 2, shifted).otherwise(symbol)

        return _bind_once(
            F.sha2(message, 256),
            lambda round_digest: F.transform(
                state, lambda symbol, i: shift_symbol(round_digest, symbol, i)
            ),
        )

    rounds = F.lit(list(range(_FEISTEL_ROUNDS))[::direction])
    return F.aggregate(rounds, symbols.cast("array<int>"), apply_round)


def _build_search_pattern(formats: Sequence[PiiFormat]) -> str:
    """Build one regex with shapes grouped by ``opening``, so two checks reject most characters."""
    shapes_by_opening: dict[str, dict[str, None]] = {}
    for fmt in formats:
        shapes_by_opening.setdefault(fmt.opening, {})[fmt.shape] = None
    return "|".join(
        f"{opening}(?:{'|'.join(shapes)})"
        for opening, shapes in shapes_by_opening.items()
    )


def _find_matches(text: Column, formats: Sequence[PiiFormat]) -> Column:
    """Extract all matches. Most texts contain no marker and skip the formats that require one."""
    marker_checks = (text.contains(fmt.marker) for fmt in formats if fmt.marker)
    markerless_formats = [fmt for fmt in formats if not fmt.marker]
    markerless_matches = (
        _extract_all(text, _build_search_pattern(markerless_formats))
        if markerless_formats
        else F.array()
    )
    has_marker = reduce(or_, marker_checks, F.lit(False))
    return F.when(
        has_marker, _extract_all(text, _build_search_pattern(formats))
    ).otherwise(markerless_matches)


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], direction: int
) -> DataFrame:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    pattern = _build_search_pattern(formats)

    def parse(value: Column) -> Column:
        candidates = []
        for format_index, fmt in enumerate(formats):
            parsed = F.struct(
                F.lit(format_index).alias("format"),
                F.lit(fmt.kind).alias("kind"),
                fmt.symbols(value).alias("symbols"),
                fmt.radices(value).alias("radices"),
            )
            validated = F.when(fmt.is_valid(value), parsed)
            candidates.append(F.when(value.rlike(f"^(?:{fmt.shape})$"), validated))
        return F.coalesce(*candidates)

    def replace(value: Column, parsed: Column) -> Column:
        def render(symbols: Column) -> Column:
            branches = (
                F.when(parsed["format"] == format_index, fmt.write(value, symbols))
                for format_index, fmt in enumerate(formats)
            )
            return F.coalesce(*branches, value)

        permuted = feistel_permute(
            parsed["symbols"], parsed["radices"], parsed["kind"], key, direction
        )
        return F.struct(
            parsed["kind"].alias("kind"), _bind_once(permuted, render).alias("value")
        )

    text = F.col("row.text").cast("string")
    found = F.col("found")
    matches = F.transform(
        _find_matches(F.coalesce(text, F.lit("")), formats),
        lambda value: _bind_once(parse(value), lambda parsed: replace(value, parsed)),
    )
    rewritten = F.when(
        F.size(found) > 0, _replace_matches(text, pattern, found["value"])
    ).otherwise(text)
    replaced = F.filter(found, lambda match: match["kind"].isNotNull())
    return (
        docs.select(F.struct("*").alias("row"))
        .select("row", matches.alias("found"))
        .withColumn("row", F.col("row").withField("text", rewritten))
        .withColumn("row", F.col("row").withField("replaced", replaced))
        .select("row.*")
    )
