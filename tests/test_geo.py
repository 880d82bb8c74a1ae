"""Test spatial searches against all-pairs SQL, including at the poles and the antimeridian."""

import math
import random

import pytest

from plaudit.dataset import Dataset
from plaudit.operators import competitors, districts, postal_codes
from plaudit.queries import load_sql_statements
from tests.support import assert_matches_sql, write_dataset

STATEMENTS = load_sql_statements()
METRES_PER_DEGREE = 111_195
CENTRES = [(0.0, 0.0), (65.0, 180.0), (-89.998, 40.0), (89.99, -100.0)]


def random_point_near(
    rng: random.Random, centre: tuple, max_offset_metres: float
) -> tuple[float, float]:
    north, east = (
        rng.uniform(-max_offset_metres, max_offset_metres) / METRES_PER_DEGREE
        for _ in range(2)
    )
    latitude = max(-90.0, min(90.0, centre[0] + north))
    longitude = centre[1] + east / math.cos(math.radians(centre[0]))
    return latitude, (longitude + 180) % 360 - 180


def write_business_dataset(directory, rng: random.Random, points) -> str:
    def make_business_row(index: int, point: tuple) -> tuple:
        postal_code = rng.choice([None, f"p{index}"])
        stars = rng.choice([None, "1", "2.5", "4"])
        categories = ",".join(rng.choices("AAAABBCD", k=rng.randrange(4)))
        coordinates = (f"{degrees:.7f}" for degrees in point)
        return (
            f"b{index}",
            None,
            None,
            None,
            None,
            postal_code,
            *coordinates,
            stars,
            None,
            categories,
        )

    return write_dataset(
        directory,
        businesses=[
            make_business_row(*indexed_point) for indexed_point in enumerate(points)
        ],
    )


@pytest.mark.parametrize(
    ("session", "crowd_size"),
    [
        ("spark", 1000),
        ("spark", 0),
        pytest.param("large_spark", 9, marks=pytest.mark.slow),
    ],
)
def test_nearby_competitors_match_sql_for_any_density_threshold(
    request, tmp_path, session, crowd_size
):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    points = [
        random_point_near(rng, centre, 900) for centre in CENTRES for _ in range(150)
    ]
    points += [
        random_point_near(rng, centre, 30)
        for centre in points[::75]
        for _ in range(120)
    ]
    points += [
        random_point_near(rng, centre, 0.6) for centre in points[::50] for _ in range(8)
    ]
    data_dir = write_business_dataset(
        tmp_path, rng, points + points[::9] + [(65, 180), (65, -180)] * 5
    )
    businesses_df = Dataset(spark, data_dir).businesses
    result_df = competitors.nearby_competitors(businesses_df, crowd_size=crowd_size)
    assert_matches_sql(result_df, STATEMENTS["nearby_competitors"], data_dir)


def test_nearest_centroid_matches_sql_for_near_far_and_out_of_range_points(
    spark, tmp_path
):
    rng = random.Random(2)
    spreads = (2_000, 150_000)
    points = [
        random_point_near(rng, centre, metres)
        for centre in CENTRES
        for metres in spreads * 40
    ]
    data_dir = write_business_dataset(tmp_path, rng, points)
    result_df = postal_codes.suggest_postal_codes(Dataset(spark, data_dir).businesses)
    assert_matches_sql(result_df, STATEMENTS["nearest_postal_centroid"], data_dir)


def test_districts_match_sql_when_sampled_points_miss_an_edge(spark, tmp_path):
    rng = random.Random(3)
    cluster_centres = [
        random_point_near(rng, centre, 900) for centre in CENTRES for _ in range(25)
    ]
    points = [
        random_point_near(rng, centre, 50)
        for centre in cluster_centres
        for _ in range(rng.randrange(1, 9))
    ]
    data_dir = write_business_dataset(tmp_path, rng, points)
    result_df = districts.business_districts(
        Dataset(spark, data_dir).businesses, scouts_per_cell=1
    )
    assert_matches_sql(result_df, STATEMENTS["business_districts"], data_dir)
