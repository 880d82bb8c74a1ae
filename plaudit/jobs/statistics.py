"""Generate a text report on the reviews, businesses and friendship graph in an export."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plaudit.filesystem import require_paths_absent
from plaudit.graph import degrees
from plaudit.operators import businesses as business_statistics
from plaudit.operators import reviews as review_statistics
from plaudit.plans.reporting import collect_concurrently, create_literal_df
from plaudit.plans.sizing import repartition_small_scan
from plaudit.plans.workspace import materialize, short_lived_tables
from plaudit.sources import exports
from plaudit.sources.sinks import read_delimited, write_delimited, write_document

TOP_ROWS = 10
EXAMPLE_ROWS = 5

_SUMMARY_SCHEMA = """
    n_businesses bigint, n_reviews bigint, n_edges bigint, n_users bigint, avg_length bigint,
    first_review string, last_review string, top_businesses array<string>,
    top_categories array<string>, n_nodes bigint, mean_degree double
"""

# The report uses a 12-hour clock (01 to 12) with no AM/PM marker.
_TIMESTAMP_FORMAT = "%Y/%m/%d %I:%M:%S"
_YEARS_TITLE = "Reviews per year"

ReportMetrics = Mapping[str, list[Row]]


def run_statistics_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    friendships_path: str,
    output: str,
    time_zone: str = "UTC",
) -> DataFrame:
    """Write the report as a single text file under ``output`` and return its summary metrics.

    Delimited inputs are split on every delimiter, and quotes are treated as literal characters.
    """
    require_paths_absent(spark, output)
    metrics = _collect_metrics(
        spark, reviews_path, businesses_path, friendships_path, time_zone
    )
    write_document(spark, _format_report(metrics), output)
    return create_literal_df(spark, [_build_summary(metrics)], _SUMMARY_SCHEMA)


def run_local_statistics_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    friendships_path: str,
    output: str,
    time_zone: str,
) -> DataFrame:
    """Write ``output/report`` and the tab-separated ``output/years``, both in ``time_zone``.

    Returns the review count per local year as read back from each output (``n_reported`` and
    ``n_exported``), with the local timestamps of that year's first and last review.
    """
    require_paths_absent(spark, output)
    metrics = _collect_metrics(
        spark, reviews_path, businesses_path, friendships_path, time_zone
    )
    schema = "year int, n_reviews bigint, first_review timestamp_ntz, last_review timestamp_ntz"
    years = create_literal_df(spark, [row.asDict() for row in metrics["years"]], schema)
    write_document(spark, _format_report(metrics), f"{output}/report")
    write_delimited(
        years.select("year", "n_reviews"), f"{output}/years", "\t", ["year"]
    )

    section = F.regexp_extract("value", rf"\n  {_YEARS_TITLE} .*((?:\n    .*)*+)", 1)
    reported = (
        spark.read.text(f"{output}/report", wholetext=True)
        .select(
            F.explode(F.regexp_extract_all(section, F.lit("[0-9].*"), 0)).alias("line")
        )
        .selectExpr(
            "from_csv(translate(line, '| ', ','), 'year int, n_reported bigint') AS row"
        )
        .select("row.*")
    )
    exported = read_delimited(
        spark, f"{output}/years", "\t", "year int, n_exported bigint"
    )
    return reported.join(exported, "year", "full").join(
        years.drop("n_reviews"), "year", "full"
    )


def _collect_metrics(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    friendships_path: str,
    time_zone: str,
) -> ReportMetrics:
    with short_lived_tables():
        summaries = {
            **_summarize_reviews(spark, reviews_path, time_zone),
            **_summarize_businesses(spark, businesses_path),
            **_summarize_friendships(spark, friendships_path),
        }
        return {
            name: sorted(rows)
            for name, rows in collect_concurrently(spark, summaries).items()
        }


def _summarize_reviews(
    spark: SparkSession, path: str, time_zone: str
) -> dict[str, DataFrame]:
    raw = exports.read_export(spark, path, exports.REVIEWS, quoted=False)
    decoded = review_statistics.decode_reviews(repartition_small_scan(raw))
    if exports.is_parquet(path):
        timestamped = review_statistics.parse_review_dates(raw)
    else:
        # Text files do not support column pruning, so parse them once into a narrow table.
        decoded = timestamped = materialize(decoded.drop("review_id", "text"))
    return {
        "reviews": review_statistics.review_summary(decoded),
        "years": review_statistics.reviews_per_local_year(timestamped, time_zone),
        "top_businesses": review_statistics.top_k_by_review_count(
            timestamped, "business_id", TOP_ROWS
        ),
    }


def _summarize_businesses(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    raw = exports.read_export(spark, path, exports.BUSINESSES, quoted=False)
    businesses = business_statistics.cast_business_columns(raw)
    return {
        "businesses": businesses.selectExpr("count(*) AS n_businesses"),
        "top_categories": business_statistics.top_categories(businesses, TOP_ROWS),
        "cities": _select_example_rows(
            business_statistics.avg_rating_by_city(businesses), "city"
        ),
        "centroids": _select_example_rows(
            business_statistics.postal_centroids(businesses), "postal_code"
        ),
    }


def _select_example_rows(df: DataFrame, key: str) -> DataFrame:
    return df.dropna(subset=key).orderBy(key).limit(EXAMPLE_ROWS)


def _summarize_friendships(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    edges = exports.read_export(spark, path, exports.FRIENDSHIPS, quoted=False)
    nodes = materialize(degrees.node_degrees(edges))
    return {
        "edges": nodes.selectExpr("coalesce(sum(out_degree), 0) AS n_edges"),
        "top_nodes": degrees.top_degree_nodes(nodes, TOP_ROWS),
        "degrees": degrees.degree_mean_median(nodes),
    }


def _get_review_time_range(metrics: ReportMetrics) -> dict[str, str | None]:
    years = metrics["years"]
    return {
        "first_review": (
            years[0].first_review.strftime(_TIMESTAMP_FORMAT) if years else None
        ),
        "last_review": (
            years[-1].last_review.strftime(_TIMESTAMP_FORMAT) if years else None
        ),
    }


def _build_summary(metrics: ReportMetrics) -> dict:
    review_stats = metrics["reviews"][0]
    degree_stats = metrics["degrees"][0]
    return {
        "n_businesses": metrics["businesses"][0].n_businesses,
        "n_reviews": review_stats.n_reviews,
        "n_edges": metrics["edges"][0].n_edges,
        "n_users": review_stats.n_users,
        "avg_length": review_stats.avg_length,
        **_get_review_time_range(metrics),
        "top_businesses": [row.business_id for row in metrics["top_businesses"]],
        "top_categories": [row.categories for row in metrics["top_categories"]],
        "n_nodes": degree_stats.n_nodes,
        "mean_degree": degree_stats.mean_degree,
    }


def _format_report(metrics: ReportMetrics) -> str:
    review_stats = metrics["reviews"][0]
    time_range = _get_review_time_range(metrics)
    sections = {
        "COUNTS": [
            _format_line("Businesses", metrics["businesses"][0].n_businesses),
            _format_line("Reviews", review_stats.n_reviews),
            _format_line("Friendship edges", metrics["edges"][0].n_edges),
        ],
        "REVIEWS": [
            _format_line("Distinct users", review_stats.n_users),
            _format_line("Mean length", review_stats.avg_length),
            _format_line("First review", time_range["first_review"]),
            _format_line("Last review", time_range["last_review"]),
            _format_line("Activity-length correlation", review_stats.report_pcc),
            _format_line("The same around exact means (Pearson)", review_stats.pearson),
            _format_table(
                "Most reviewed", metrics["top_businesses"], "business_id", "n_reviews"
            ),
            _format_table("Reviews per year", metrics["years"], "year", "n_reviews"),
        ],
        "BUSINESSES": [
            _format_table("Some city ratings", metrics["cities"], "city", "avg_stars"),
            _format_table(
                "Top categories",
                metrics["top_categories"],
                "categories",
                "n_businesses",
            ),
            _format_table(
                "Some centroids",
                metrics["centroids"],
                "postal_code",
                "latitude",
                "longitude",
            ),
        ],
        "FRIENDSHIPS": [
            _format_line("Nodes", metrics["degrees"][0].n_nodes),
            _format_table(
                "Most connected",
                metrics["top_nodes"],
                "direction",
                "node",
                "in_degree",
                "out_degree",
            ),
            _format_table(
                "Degrees",
                metrics["degrees"],
                "direction",
                "mean_degree",
                "report_median",
                "median_degree",
            ),
        ],
    }
    return "\n\n".join("\n".join([title, *parts]) for title, parts in sections.items())


def _format_value(value: object) -> str:
    if value is None:
        return "(none)"
    return f"{value:.6f}" if isinstance(value, float) else str(value)


def _format_line(label: str, value: object) -> str:
    return f"  {label}: {_format_value(value)}"


def _format_table(title: str, rows: Iterable[Row], *columns: str) -> str:
    lines = (
        "    " + " | ".join(_format_value(row[column]) for column in columns)
        for row in rows
    )
    return "\n".join([f"  {title} ({', '.join(columns)}):", *lines])
