"""Test that models avoid holdout leakage and handle small or empty training sets."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when

from mapweave.box import BOX_TYPE
from mapweave.models.category import predict_categories
from mapweave.models.height import predict_heights
from mapweave.models.hubs import assign_hubs
from tests.support import build, properties
from tests.support.compare import assert_same_rows, collect_rows

BUILDING_COLUMNS = f"""
    id long, height double, subtype string, class string, num_floors int, geometry binary, bbox {BOX_TYPE}
"""


def relabel_holdout(df, predictions, label_col, value):
    is_holdout = col("id").isin(
        [key for key, _, split, _ in predictions if split == "test"]
    )
    return df.withColumn(label_col, when(is_holdout, value).otherwise(col(label_col)))


def test_height_model(spark):
    rng = random.Random(1)
    square = build.rectangle(0, 0, 1e-4, 1e-4)
    rows = []
    for key in range(1500):
        class_floor_pairs = [
            ("shed", 1),
            ("house", rng.randint(2, 3)),
            ("office", rng.randint(9, 11)),
            (None, 5),
        ]
        building_class, floors = rng.choice(class_floor_pairs)
        height = rng.choices(
            [3.2 * floors + rng.gauss(0, 0.3), None, -1.0, 999.0], [80, 15, 4, 1]
        )[0]
        wkb = rng.choice([square] * 20 + build.UNUSABLE_GEOMETRIES)
        reported_floors = rng.choice([floors, floors, None, 0, -2])
        rows.append(
            (
                key,
                height,
                None,
                building_class,
                reported_floors,
                wkb,
                build.stored_box(wkb),
            )
        )
    buildings_df = build.table(spark, rows, BUILDING_COLUMNS)
    predictions = collect_rows(predict_heights(buildings_df))
    source_rows = [SimpleNamespace(id=row[0], height=row[1]) for row in rows]
    properties.building_height_model(
        predictions, SimpleNamespace(map_building=source_rows), None
    )
    rerun_df = predict_heights(
        relabel_holdout(buildings_df, predictions, "height", 5000.0)
    )
    assert_same_rows(
        rerun_df.drop("height"),
        [(key, split, height) for key, _, split, height in predictions],
    )


@pytest.mark.parametrize(
    ("heights", "predicted"), [([None, 0.0], None), ([8.0] * 9 + [None], 8.0)]
)
def test_height_model_with_missing_or_constant_labels(spark, heights, predicted):
    buildings_df = build.table(
        spark, [(*row, *[None] * 5) for row in enumerate(heights)], BUILDING_COLUMNS
    )
    assert_same_rows(
        predict_heights(buildings_df).select("predicted_height"),
        [(predicted,)] * len(heights),
    )


def test_height_model_with_all_null_features(spark):
    buildings_df = build.table(
        spark, [(key, key + 1.0, *[None] * 5) for key in range(9)], BUILDING_COLUMNS
    )
    assert all(
        1 <= height <= 9 for *_, height in collect_rows(predict_heights(buildings_df))
    )


def test_category_model(spark):
    rng = random.Random(2)
    keywords = {
        "cafe": "Café",
        "bank": "Банк",
        "gym": "ジム",
        "park": "Green",
        None: "Green",
    }
    categories = [rng.choice(list(keywords)) for _ in range(1000)]
    name_variants = [
        [f"n{n} {keywords[c]}", f" N{n}\t{keywords[c].upper()} "]
        for n, c in enumerate(categories)
    ]
    names = [rng.choice(variants * 5 + ["", None]) for variants in name_variants]
    places_df = build.table(
        spark,
        zip(range(1000), names, categories),
        "id long, name string, category string",
    )
    predictions = collect_rows(predict_categories(places_df))
    source_rows = [
        SimpleNamespace(id=key, category=category)
        for key, category in enumerate(categories)
    ]
    properties.place_category_model(
        predictions, SimpleNamespace(map_place=source_rows), None
    )
    rerun_df = predict_categories(
        relabel_holdout(places_df, predictions, "category", "leaked")
    )
    assert_same_rows(
        rerun_df.drop("category"),
        [(key, split, category) for key, _, split, category in predictions],
    )
    assert {
        row[3]
        for row in collect_rows(predict_categories(places_df.where("category IS NULL")))
    } == {None}


def test_hubs_are_compact_and_ignore_row_order(spark):
    positions = build.clustered_positions(3, 4000, 500_000)
    assignments = collect_rows(assign_hubs(build.positions(spark, positions), 12))
    properties.assert_compact_territories(assignments, dict(enumerate(positions)), 12)
    assert_same_rows(
        assign_hubs(build.positions(spark, positions).repartition(3), 12), assignments
    )


@pytest.mark.parametrize(
    ("spots", "hubs"),
    [
        ([], 0),
        ([(180.0, 5.0), (-180.0, 5.0), (0.0, 90.0), (9.0, 90.0)], 2),
        ([(n * 1e-7, 0.0) for n in range(13)], 12),
    ],
)
def test_hubs_with_few_positions(spark, spots, hubs):
    assignments = collect_rows(assign_hubs(build.positions(spark, spots), 12))
    properties.assert_compact_territories(assignments, dict(enumerate(spots)), hubs)
