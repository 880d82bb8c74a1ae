"""End-to-end tests for the batch jobs, run through the CLI from delimited input to output files."""

from datetime import datetime
from pathlib import Path

import pytest

from plaudit.cli import main
from plaudit.jobs.join import run_join_job
from plaudit.sources import exports, sinks, word_lists
from tests import examples
from tests.support import (
    assert_rows_equal,
    frame,
    settings,
    write_dataset,
    read_part_file_lines,
)

pytestmark = pytest.mark.usefixtures("spark")

JOB_INPUTS = {
    "rank": ("reviews", "lexicon", "stopwords"),
    "statistics": ("reviews", "businesses", "friendships"),
    "join": ("reviews", "businesses"),
    "export": ("reviews", "businesses"),
    "word-lists": ("lexicon", "stopwords"),
}


def write_lines(path: Path, rows, separator: str = "\t") -> None:
    path.parent.mkdir(exist_ok=True)
    lines = (
        separator.join("" if value is None else str(value) for value in row)
        for row in rows
    )
    path.write_text("\n".join(lines), encoding="utf-8")


@pytest.fixture
def run(tmp_path):
    """Write the example input files (two for reviews) and return a function that runs a job."""
    write_lines(tmp_path / "reviews" / "1.tsv", ["abcde", *examples.REVIEWS[:3]])
    write_lines(tmp_path / "reviews" / "2.tsv", ["vwxyz", *examples.REVIEWS[3:]])
    write_lines(tmp_path / "businesses", ["abcdefghijk", *examples.BUSINESSES])
    write_lines(tmp_path / "friendships", ["xy", *examples.FRIENDSHIPS], ",")
    write_lines(
        tmp_path / "lexicon", [("love", -1), *examples.LEXICON.items(), ("odd", 1.5)]
    )
    write_lines(tmp_path / "stopwords", examples.STOPWORDS)

    def run_job(job: str, *options: str) -> Path:
        path_args = [
            f"--{name}={tmp_path / name}" for name in (*JOB_INPUTS[job], "output")
        ]
        main([job, *path_args, *options])
        return tmp_path / "output"

    return run_job


def test_rank_writes_single_sorted_file_and_keeps_last_score_of_duplicate_term(
    run, capsys
):
    output = run("rank", "-k", "2")
    assert read_part_file_lines(output) == [
        ["(b1,9)", "(b9,3)", "(b2,0)", "(b4,0)", "(b3,-2)"]
    ]
    assert capsys.readouterr().out.split() == ["0", "b1", "+9", "1", "b9", "+3"]


def test_rank_matched_sums_all_scores_of_duplicate_term(run):
    assert read_part_file_lines(run("rank", "--matched")) == [
        ["(b1,9)", "(b9,2)", "(b4,0)", "(b3,-2)"]
    ]


def test_statistics_report_contains_all_sections(run):
    (report,) = read_part_file_lines(run("statistics"))
    expected_in_order = [
        "COUNTS",
        "Businesses: 5",
        "Reviews: 7",
        "Friendship edges: 7",
        "REVIEWS",
        "Distinct users: 4",
        "Mean length: 13",
        "First review: 2010/01/01 12:00:00",
        "Last review: 2013/07/01 02:30:00",
        "Activity-length correlation: 0.320000",
        "b1 | 2",
        "2010 | 2",
        "2011 | 1",
        "BUSINESSES",
        "Phoenix | 3.750000",
        "Cafes, Food | 2",
        "02108 | 42.250000 | -71.000000",
        "FRIENDSHIPS",
        "in | c | 3 | 1",
        "out | a | 1 | 3",
        "in | 1.400000 | 1.000000 | 1.000000",
    ]
    lines = [line.strip() for line in report]
    assert [line for line in lines if line in expected_in_order] == expected_in_order


def test_join_registers_table_and_writes_sample_and_top_reviewers(run, spark):
    output = run("join")
    joined = spark.table("business_reviews")
    assert (joined.count(), len(joined.columns), joined.columns[0]) == (
        6,
        15,
        "business_id",
    )
    assert [len(part) for part in read_part_file_lines(output / "sample")] == [6]
    assert read_part_file_lines(output / "top_reviewers") == [
        ["u1,3", "u2,2", "u3,1", "u4,1"]
    ]


def test_exports_are_single_sorted_files(run):
    output = run("export")
    assert read_part_file_lines(output / "years") == [
        ["2010\t2", "2011\t1", "2012\t2", "2013\t2"]
    ]
    assert read_part_file_lines(output / "cities") == [
        ["Boston\t4.5", "Phoenix\t3.75", "Toronto\t2.0"]
    ]
    assert read_part_file_lines(output / "centroids")[0][:2] == [
        "\t42.5\t-71.25",
        "02108\t42.25\t-71.0",
    ]


@pytest.mark.parametrize("command", [["export"], ["statistics", "--years"]])
def test_yearly_counts_use_configured_time_zone(run, command):
    output = run(*command, "--time-zone=America/New_York")
    (years,) = read_part_file_lines(output / "years")
    assert years == ["2009\t1", "2010\t2", "2011\t1", "2012\t2", "2013\t1"]


def test_history_joins_reviews_to_business_version_as_of_review_time(spark, tmp_path):
    def make_record(day: int, business_id: str, name: str, line_no: int = 2):
        return (
            "f",
            line_no,
            datetime(1970, 1, day),
            f"{business_id}\t{name}" + "\t" * 9,
        )

    lines = [
        make_record(2, "old", "A"),
        make_record(3, "old", "X"),
        make_record(3, "old", "B", line_no=3),
    ]
    lines.append(make_record(3, "new", "N"))
    timestamps = {"before": "172799", "from": "172800", "undated": "n/a"}
    data_dir = write_dataset(
        tmp_path,
        businesses=[("old", "A", *[None] * 9)],
        business_lines=lines,
        reviews=[
            (name, "u", business, None, timestamps[name])
            for name in timestamps
            for business in ("old", "new")
        ],
    )
    main(["history", f"--data={data_dir}", f"--output={tmp_path}/out"])
    history = spark.read.parquet(f"{tmp_path}/out/history.parquet")
    reviews = spark.read.parquet(f"{tmp_path}/out/reviews.parquet")
    changed_at = datetime(1970, 1, 3)
    assert_rows_equal(
        history.select("name", "version", "valid_from", "valid_to"),
        [
            ("A", 1, None, changed_at),
            ("B", 2, changed_at, None),
            ("N", 1, changed_at, None),
        ],
    )
    assert_rows_equal(
        reviews.select("review_id", "business_id", "version"),
        [
            ("before", "old", 1),
            ("from", "old", 2),
            ("before", "new", None),
            ("from", "new", 1),
        ],
    )


def test_word_lists_job_writes_parquet_and_quarantines_malformed_lines(run, spark):
    output = run("word-lists")
    lexicon = word_lists.read_lexicon(spark, str(output / "lexicon.parquet"))
    assert_rows_equal(lexicon, examples.LEXICON.items())
    stopwords = word_lists.read_stopwords(spark, str(output / "stopwords.parquet"))
    assert_rows_equal(stopwords, examples.STOPWORDS)
    rejected = spark.read.parquet(str(output / "quarantine.parquet"))
    assert_rows_equal(rejected.drop("file_name"), [("bad_score", "odd\t1.5")])


def test_read_lexicon_raises_on_duplicate_term_by_default(run, spark, tmp_path):
    with pytest.raises(Exception, match="repeated lexicon term love"):
        word_lists.read_lexicon(spark, str(tmp_path / "lexicon")).collect()


@pytest.mark.parametrize("job", [*JOB_INPUTS, "rank --matched"])
def test_job_fails_without_writing_when_output_exists(run, tmp_path, job):
    existing_dir = tmp_path / "output" / "centroids"
    existing_dir.mkdir(parents=True)
    with pytest.raises(FileExistsError):
        run(*job.split())
    assert list(existing_dir.parent.rglob("*")) == [existing_dir]


def test_read_export_respects_quoted_option(spark, tmp_path):
    (tmp_path / "edges.csv").write_text('from,to\n"a","b"\n')
    path = str(tmp_path / "edges.csv")
    assert_rows_equal(
        exports.read_export(spark, path, exports.FRIENDSHIPS), [("a", "b")]
    )
    assert_rows_equal(
        exports.read_export(spark, path, exports.FRIENDSHIPS, quoted=False),
        [('"a"', '"b"')],
    )


def test_part_files_in_name_order_match_single_file_output(spark, tmp_path):
    ranking = spark.range(500).selectExpr(
        "id AS rank", "string(nullif(id, 0)) AS business_id", "-id AS sentiment"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sinks.write_ranking(ranking.repartition(5), str(tmp_path / "one"))
        sinks.write_ranking(
            ranking.repartition(5), str(tmp_path / "many"), single_file=False
        )
    expected = ["(,0)", *(f"({i},-{i})" for i in range(1, 500))]
    parts = read_part_file_lines(tmp_path / "many")
    assert read_part_file_lines(tmp_path / "one") == [expected]
    assert len(parts) > 1 and sum(parts, []) == expected


# RawLocalFileSystem supports native file concatenation.
@pytest.mark.parametrize("file_system", ["LocalFileSystem", "RawLocalFileSystem"])
def test_single_file_output_concatenates_parts_sorted_in_parallel(
    large_spark, tmp_path, monkeypatch, file_system
):
    part_counts, concatenate = [], sinks.concatenate

    def concatenate_spy(spark, parts, target):
        part_counts.append(len(parts))
        concatenate(spark, parts, target)

    monkeypatch.setattr(sinks, "concatenate", concatenate_spy)
    df = large_spark.range(500).selectExpr(
        "id AS rank", "'b' AS business_id", "id AS sentiment"
    )
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "fs.file.impl": f"org.apache.hadoop.fs.{file_system}",
        "fs.file.impl.disable.cache": "true",
    }
    with settings(large_spark, conf):
        sinks.write_ranking(df.repartition(5), str(tmp_path / "ranking"))
        sinks.write_delimited(
            df.repartition(5), str(tmp_path / "table"), ";", order=["rank"]
        )
        sinks.write_delimited(df.where("rank < 0"), str(tmp_path / "empty"), ";")
    assert read_part_file_lines(tmp_path / "ranking") == [
        [f"(b,{i})" for i in range(500)]
    ]
    assert read_part_file_lines(tmp_path / "table") == [
        [f"{i};b;{i}" for i in range(500)]
    ]
    assert read_part_file_lines(tmp_path / "empty") == [[]]
    assert min(part_counts[:2]) > 1 and (tmp_path / "table" / "_SUCCESS").exists()


@pytest.mark.parametrize("first_known", [0, 2_850])
def test_join_sample_is_full_size_regardless_of_first_match_position(
    large_spark, tmp_path, first_known
):
    reviews = [(f"r{i}", "u", f"b{i}", None, None) for i in range(3_000)]
    businesses = [(f"b{i}", *[None] * 10) for i in range(first_known, 3_000)]
    data_dir = write_dataset(tmp_path / "data", reviews=reviews, businesses=businesses)
    paths = (f"{data_dir}/{name}.parquet" for name in ("reviews", "businesses"))
    run_join_job(large_spark, *paths, f"{tmp_path}/out")
    assert [
        len(part) for part in read_part_file_lines(tmp_path / "out" / "sample")
    ] == [100]


def test_delimited_files_round_trip_nulls_and_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " a ",
        "a\tb",
        'a "b"',
        '"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "#a",
        "é",
    ]
    rows = [(value, None) for value in values]
    sinks.write_delimited(
        frame(spark, rows, "a string, b double"), str(tmp_path / "out"), "\t"
    )
    assert_rows_equal(
        sinks.read_delimited(spark, str(tmp_path / "out"), "\t", "a string, b double"),
        rows,
    )


def test_cli_lists_and_runs_named_queries(spark, tmp_path, capsys):
    main(["list"])
    assert "mean_degree" in capsys.readouterr().out
    data_dir = write_dataset(tmp_path, friendships=examples.FRIENDSHIPS)
    main(["query", "mean_degree", f"--data={data_dir}", f"--output={tmp_path / 'out'}"])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [(5, 1.4, 1.4)])


def test_clean_repairs_by_majority_vote_per_city_and_logs_every_change(spark, tmp_path):
    raw_locations = {
        "a": ("Éde", "AA", "10.0", "50.0"),
        "b": ("Éde", "AA", "10.1", "50.1"),
        "c": (" éde ", "AA", "10.2", "50.2"),
        "swapped": ("ÉDE", "AA", "50.10", "10"),
        "far": ("Éde", "AA", "11.2", "50"),
        "placeholder": ("Éde", "AA", "0.0", "-0"),
        "tied": ("éde", None, "1", "2"),
        "too few": ("ÉDE", None, "120", "45"),
        "townless": ("  ", "AA", "n/a", "3"),
    }
    expected_repairs = [
        ("c", "city", " éde ", "Éde"),
        ("swapped", "city", "ÉDE", "Éde"),
        ("swapped", "latitude", "50.10", "10"),
        ("swapped", "longitude", "10", "50.10"),
        ("placeholder", "latitude", "0.0", None),
        ("placeholder", "longitude", "-0", None),
        ("tied", "city", "éde", "ÉDE"),
        ("too few", "latitude", "120", "45"),
        ("too few", "longitude", "45", "120"),
        ("townless", "city", "  ", None),
        ("townless", "latitude", "n/a", None),
        ("townless", "longitude", "3", None),
    ]
    rows = {
        key: [key, "name", None, city, state, "007", *coordinates, "4,5", "12+", "A, B"]
        for key, (city, state, *coordinates) in raw_locations.items()
    }
    data_dir = write_dataset(tmp_path / "data", businesses=rows.values())
    main(
        [
            "clean",
            f"--businesses={data_dir}/businesses.parquet",
            f"--output={tmp_path}/out",
        ]
    )

    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/repairs.parquet"), expected_repairs
    )
    for key, column, _, new_value in expected_repairs:
        rows[key][exports.BUSINESSES.columns.index(column)] = new_value
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/businesses.parquet"), rows.values()
    )
