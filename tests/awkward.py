"""A small dataset covering the edge cases that the input formats allow.

All data is synthetic, including the deliberately corrupted text and lines. It is also skewed: one
business, one user, one friendship hub and one coordinate each account for about a third of the rows
in their table.
"""

import random
from datetime import datetime
from pathlib import Path

from tests.support import encode_text, write_dataset

_EDGE_CASE_IDS = ["", " ", "A", "a", "a ", "é", "\uffff", "😀", "it's", "7\n"]
_USERS = _EDGE_CASE_IDS + [f"u{i}" for i in range(40)]
_BUSINESSES = _EDGE_CASE_IDS + [f"b{i}" for i in range(110)]

LEXICON = {
    "good": 3,
    "great": 4,
    "bad": -3,
    "awful": -5,
    "meh": 0,
    "n00b": -2,
    "a_b": 1,
    "no": -1,
    "not good": -2,
    "not good enough": -4,
    "good enough": 1,
    "good good": 5,
    "Good": -5,
    "cover-up": -3,
    "coverup": 2,
    "naïve": -2,
    "!!": 5,
    "": 5,
}
STOPWORDS = ["no", "not", "it", "The", "", "not good"]

_WORDS = [
    *LEXICON,
    "bad",
    "bad",
    "awful",
    "it",
    "the",
    "food",
    "GREAT!",
    "good\nbad",
    "\u212aing",
]
_WORDS += ["café", "😀", "enough", "bad\u00a0", " "]

_EDGE_CASE_TEXTS = [
    None,
    "",
    '""',
    '"Z29vZA=="',
    "Z29v ZA",
    "Z29vZA= =",
    "Z29vZ",
    "Z29vZA=",
    "Z2==9v",
    "====",
    encode_text(b"bad \xff\xe2\x82 good \xed\xa0\x80 \xf0\x9f\x98"),
    encode_text("good good good not good enough " * 900),
]

_EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "0",
    "9999999999",
    "1.5E9",
    "1293839999.9",
    "1293840000",
    "12.",
]
_EDGE_CASE_DATES += [
    "-5",
    "1247767572000",
    "0000000001",
    "1583634600",
    "1604194200",
    "١٢٣",
]

_EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "4,5",
    "1e3",
    " 4",
    "4\n",
    "-0.0",
    ".5",
    "+4",
    "200",
]

_POINTS = [
    (47.0, 179.999),
    (47.0, -179.999),
    (89.999, 10.0),
    (89.999, -170.0),
    (-33.0, 151.0),
    (0.0, 0.0),
]
_BOUNDARY_COORDINATES = [
    ("90", "0"),
    ("90", "180"),
    ("-90", "5"),
    ("47", "180"),
    ("47", "-180"),
    ("-0.0", "0"),
]

_CITIES = [
    None,
    "",
    "Ayr",
    "ayr",
    "Ayr ",
    " ",
    "Tab\tTown",
    'The "Cut"',
    "Back\\",
    "Two\nLines",
    "#1",
]
_CATEGORIES = [
    "Bars",
    "Bars",
    "bars",
    " Food ",
    "Food",
    "Cafés",
    "",
    " ",
    "\tGym",
    "Tom's",
]

_DELIVERY_TIMES = [
    datetime(2024, 2, 1, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1, 2, 0, 0, 5),
]


def _skewed_choice(rng: random.Random, values: list) -> str | None:
    return values[-1] if rng.random() < 1 / 3 else rng.choice([None, *values])


def _generate_review(rng: random.Random) -> tuple:
    text = encode_text(" ".join(rng.choices(_WORDS, k=rng.randrange(12))))
    base_seconds = rng.choice([1293839000, 1450000000, 1583630000, 1680000000])
    epoch_seconds = base_seconds + rng.choice(
        [900 * rng.randrange(30), 1801, 43200 * rng.randrange(90)]
    )
    return (
        f"r{rng.randrange(450)}",
        _skewed_choice(rng, _USERS),
        _skewed_choice(rng, ["unlisted", *_BUSINESSES[:30]]),
        text if rng.random() < 0.9 else rng.choice(_EDGE_CASE_TEXTS),
        f"{epoch_seconds}.0" if rng.random() < 0.9 else rng.choice(_EDGE_CASE_DATES),
    )


def _generate_coordinates(rng: random.Random) -> tuple:
    sample = rng.random()
    if sample < 1 / 3:
        return "-33.0", "151.0"
    if sample < 0.45:
        return rng.choice(
            [
                *_BOUNDARY_COORDINATES,
                (rng.choice(_EDGE_CASE_NUMBERS), "1"),
                ("1", rng.choice(_EDGE_CASE_NUMBERS)),
            ]
        )
    latitude, longitude = rng.choice(_POINTS)
    return (
        f"{latitude - rng.random() / 200:.6f}",
        f"{longitude + rng.uniform(-1, 1) / 1000:.6f}",
    )


def _generate_business(rng: random.Random, business_id: str | None) -> tuple:
    return (
        business_id,
        rng.choice([None, "Café", 'Say "Hi"', "A, B"]),
        rng.choice([None, "1 Main St", "2\tMain St"]),
        rng.choice(_CITIES),
        rng.choice([None, "", "AA", "BB"]),
        rng.choice(
            [None, None, "", "00100", "100", "D0F 1Q2", "N", "S", "E", "W", business_id]
        ),
        *_generate_coordinates(rng),
        rng.choice(["4", "4.0", "1.5", "3.5", "5", rng.choice(_EDGE_CASE_NUMBERS)]),
        rng.choice([None, "0", "8", "010", "12+", "9" * 18, "9" * 19]),
        rng.choice(
            [
                None,
                *(",".join(rng.choices(_CATEGORIES, k=size)) for size in range(1, 6)),
            ]
        ),
    )


def _generate_friendships(rng: random.Random) -> list[tuple]:
    edges = [
        (_skewed_choice(rng, _USERS), rng.choice([None, *_USERS])) for _ in range(240)
    ]
    chain = ["u1", "c5", "c2", "c4", "c1"]
    disconnected_edges = [
        ("i1", "i2"),
        ("i2", "i1"),
        ("i3", "i3"),
        ("i4", None),
        (None, None),
    ]
    return [*edges, *zip(chain, chain[1:], strict=False), *disconnected_edges]


def _generate_line(rng: random.Random, record: tuple, separator: str) -> str:
    def format_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ")
        # The format cannot represent a backslash immediately before a closing quote.
        force_quotes = rng.random() < 0.3 and not text.endswith("\\")
        needs_quotes = separator in text or text.startswith('"') or force_quotes
        return '"{}"'.format(text.replace('"', '\\"')) if needs_quotes else text

    fields = [format_field(value) for value in record]
    malformed_variants = [
        [],
        fields[:-1],
        [*fields, "x"],
        ["", *fields[1:]],
        [""] * len(fields),
        ["header"],
    ]
    return separator.join(
        fields if rng.random() < 0.8 else rng.choice(malformed_variants)
    )


def _generate_archive(
    rng: random.Random, records: list[tuple], separator: str
) -> list[tuple]:
    """Generate five files in three deliveries. One file is header-only and one has no header."""
    delivery_by_file = dict(
        zip(["z.txt", "a b+%41é.txt", "b=c.txt", "A.txt"], [0, 1, 1, 2], strict=True)
    )
    rows = [("empty.txt", 1, _DELIVERY_TIMES[2], "header")]
    for offset, (name, delivery) in enumerate(delivery_by_file.items()):
        lines = [
            "header",
            *(_generate_line(rng, record, separator) for record in records[offset::4]),
        ]
        rows += [
            (name, line_no, _DELIVERY_TIMES[delivery], line)
            for line_no, line in enumerate(lines, 1)
        ]
    rng.shuffle(rows)
    return [row for row in rows if row[:2] != ("A.txt", 1)]


def _generate_word_list_lines() -> list[tuple]:
    terms = [
        "good\t3",
        "bad\t-3",
        "",
        "good\t+1\textra",
        "\t2",
        "food",
        "great\t2.5",
        "bad\t-03",
    ]
    terms += ["it\t4", *["awful\t999999999"] * 3, "meh\t1234567890"]
    terms += [" good\t1", '"the"\t1', "the\t0", "\t", "enough\t 1"]
    files = {
        "terms.tsv": terms,
        "stop.txt": ["it", "", "it", "The", "bad ", " "],
        "x.txt": ["no\t1"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rows[::-1]


def write_edge_case_dataset(directory: Path, seed: int = 0) -> str:
    """Write the dataset and return its path."""
    rng = random.Random(seed)
    reviews = [_generate_review(rng) for _ in range(500)]
    reviews += rng.choices(reviews, k=20) + [reviews[0]] * 60
    businesses = [_generate_business(rng, business_id) for business_id in _BUSINESSES]
    friendships = _generate_friendships(rng)
    updates = [
        _generate_business(rng, rng.choice([None, "new", "newer", *_BUSINESSES[:15]]))
        for _ in range(60)
    ]
    return write_dataset(
        directory,
        reviews=reviews,
        businesses=businesses,
        friendships=friendships,
        lexicon=LEXICON.items(),
        stopwords=[(word,) for word in STOPWORDS],
        review_ratings=[
            (f"r{i}", rng.randint(1, 5), i % 5 == 0) for i in range(0, 500, 2)
        ],
        review_lines=_generate_archive(
            rng, [_generate_review(rng) for _ in range(120)] + reviews[:10], "\t"
        ),
        business_lines=_generate_archive(rng, updates + businesses[10:30], "\t"),
        friendship_lines=_generate_archive(
            rng, _generate_friendships(rng)[-120:] + friendships[:10], ","
        ),
        wordlist_lines=_generate_word_list_lines(),
    )
