"""Check every named query against its reference SQL or its invariants on several datasets."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plaudit.queries import catalog, load_sql_statements
from tests import guarantees
from tests.awkward import write_edge_case_dataset
from tests.support import assert_matches_sql, write_dataset

QUERIES = catalog()
STATEMENTS = load_sql_statements()

# These queries must meet stricter quality thresholds on the larger sample.
ML_QUERIES = """
    review_polarity_classifier business_category_inference business_stars_regression
    business_recommendations
    """.split()

# These queries run hundreds of Spark jobs with the large-input plans, so that case is marked slow.
SLOW_AT_SCALE_QUERIES = """
    bias_adjusted_business_sentiment business_districts friendship_communities friendship_pagerank
    nearby_competitors nearest_postal_centroid reviewer_segments
    """.split()

CASES = [
    *(("larger_sample", name) for name in ML_QUERIES),
    *((kind, name) for kind in ("sample", "awkward") for name in QUERIES),
    *(
        ("awkward_as_if_large", name)
        for name in QUERIES
        if name not in SLOW_AT_SCALE_QUERIES
    ),
    *(
        pytest.param("awkward_as_if_large", name, marks=pytest.mark.slow)
        for name in SLOW_AT_SCALE_QUERIES
    ),
    *(("empty", name) for name in QUERIES),
]


def check(name: str, spark: SparkSession, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    else:
        getattr(guarantees, name)(result_df.collect(), data_dir)


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    large_spark: SparkSession,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Start the selected checks concurrently, since a single check leaves most cores idle."""
    edge_case_dir = write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))
    inputs = {
        "sample": (spark, str(data_root / "sf0.01")),
        "larger_sample": (spark, str(data_root / "sf0.1")),
        "awkward": (spark, edge_case_dir),
        "awkward_as_if_large": (large_spark, edge_case_dir),
        "empty": (spark, write_dataset(tmp_path_factory.mktemp("empty"))),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["kind"], case["name"]): pool.submit(
            check, case["name"], *inputs[case["kind"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "keys"),
    [("reviews_per_year", ["year"]), ("degree_histogram", ["direction", "degree"])],
)
def test_reports_are_sorted_ascending(
    spark, data_root, name: str, keys: list[str]
) -> None:
    rows = QUERIES[name](spark, str(data_root / "sf0.01")).collect()
    sort_keys = [[(row[key] is not None, row[key]) for key in keys] for row in rows]
    assert len(sort_keys) > 10 and sort_keys == sorted(sort_keys)


def test_every_sql_statement_has_a_query() -> None:
    assert set(STATEMENTS) <= set(QUERIES)


def test_every_query_has_docstring_and_standard_signature() -> None:
    for query in QUERIES.values():
        assert inspect.getdoc(query)
        assert list(inspect.signature(query).parameters) == ["spark", "data_dir"]
