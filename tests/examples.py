"""Small synthetic datasets whose expected results can be calculated by hand."""

from tests.support import encode_text

REVIEWS = [
    ("r1", "u1", "b1", encode_text("Great food, GREAT staff!"), "1262304000.0"),
    ("r2", "u1", "b1", encode_text("not good"), "1293839999.9"),
    ("r3", "u1", "b2", encode_text("good\nbad"), "1293840000.0"),
    ("r4", "u2", "b2", encode_text("naïve café 😀"), "1325376000"),
    ("r5", "u2", "b3", encode_text("no fun,  terrible terrible"), "1341153000.0"),
    ("r6", "u3", "b9", encode_text("love it"), "1356998400.0"),
    ("r7", "u4", "b4", encode_text("good bad"), "1372689000.0"),
]

BUSINESSES = [
    (
        "b1",
        "One",
        "1 Main",
        "Phoenix",
        "AZ",
        "85001",
        "33.5",
        "-112.0",
        "4.5",
        "3",
        "Cafes, Food",
    ),
    (
        "b2",
        "Two",
        "2 Main",
        "Phoenix",
        "AZ",
        "85001",
        "33.0",
        "-112.5",
        "3.0",
        "5",
        "Food, Cafes",
    ),
    (
        "b3",
        "Three",
        "3 King",
        "Toronto",
        "ON",
        "M5V 2T6",
        "43.5",
        "-79.5",
        "2",
        "9",
        "Cafes, Food",
    ),
    (
        "b4",
        "Four",
        "4 Park",
        "Boston",
        "MA",
        "02108",
        "42.25",
        "-71.0",
        "5.0",
        "1",
        "Bars",
    ),
    (
        "b5",
        "Five",
        "5 Park",
        "Boston",
        "MA",
        None,
        "42.5",
        "-71.25",
        "4.0",
        "0",
        "Bars",
    ),
]

FRIENDSHIPS = [tuple(edge) for edge in "ab ab ac bc cc da be".split()]

# The last three entries can never match: a stop word, a phrase and an accented word.
LEXICON = {
    "good": 3,
    "great": 3,
    "love": 3,
    "fun": 4,
    "bad": -3,
    "terrible": -3,
    "no": -1,
    "not good": -2,
    "naïve": -2,
}
STOPWORDS = [("no",), ("not",), ("it",)]
