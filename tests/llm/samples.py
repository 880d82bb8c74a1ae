"""Helpers for building small test corpora. All text is synthetic."""

import itertools
import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence, Set
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMN_NAMES = """
    row size score kept label node digest found draw rank group path blob_id findings text_hash
    source_key row_number verdict grade part place keys page content _salt _range _key_hash a.b
    """.split()


def generate_text(
    seed: Hashable, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo pe du"
) -> str:
    """Generate random words of two to four syllables, with "the" as every fourth word."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join("the" if i % 4 == 3 else word for i, word in enumerate(words))


def replace_random_words(text: str, seed: Hashable, n_edits: int) -> str:
    """Replace ``n_edits`` random words in the text with words that occur nowhere else."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with those the operators use."""
    extra_columns = (name for name in CLASHING_COLUMN_NAMES if name not in df.columns)
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding clashing columns."""
    return with_clashing_columns(
        frame(spark, [(*row, *[None] * 5)[:5] for row in rows], DOCUMENTS_SCHEMA)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_python_workers_per_task(plan: str) -> int:
    """Return the maximum number of Python operators chained without an exchange between them."""
    max_workers, ancestors = 0, [(-1, 0)]
    for line in plan.splitlines():
        indent, node = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w*)", line).groups()
        while ancestors[-1][0] >= len(indent):
            ancestors.pop()
        is_python = bool(re.search("Python|InArrow|InPandas", node))
        ancestors.append(
            (len(indent), 0 if "Exchange" in node else ancestors[-1][1] + is_python)
        )
        max_workers = max(max_workers, ancestors[-1][1])
    return max_workers


def reference_jaccard_clusters(
    sets: Mapping[int, Set], threshold: str
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using all-pairs Jaccard."""
    clusters = {key: {key} for key in sets}
    for left, right in itertools.combinations(sets, 2):
        n_shared = len(sets[left] & sets[right])
        is_similar = n_shared and n_shared >= Fraction(threshold) * len(
            sets[left] | sets[right]
        )
        if is_similar and clusters[left] is not clusters[right]:
            clusters[left] |= clusters[right]
            clusters.update(dict.fromkeys(clusters[right], clusters[left]))
    return {key: min(members) for key, members in clusters.items()}
