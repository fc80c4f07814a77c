"""Predict building heights from use, floor count, footprint and location.

A ridge regression predicts log height. The smoothed mean residual of each grid cell is then added to capture
local effects, such as taller buildings downtown.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, least, lit

from mapweave.functions import geometry
from mapweave.functions.boxes import grid_cell
from mapweave.models.holdout import TRAIN, holdout_role
from mapweave.operators.balance import lookup_join
from mapweave.storage import materialize

_FEATURES = {
    "known_floors": "double(coalesce(num_floors > 0, false))",
    "log_floors": "ln(greatest(num_floors, 1))",
    "log_footprint": "ln(greatest(footprint_m2, 1))",
    # Interaction terms: building use is a strong predictor only when the floor count is unknown.
    "fine_use": "concat_ws('/', string(known_floors), class)",
    "broad_use": "concat_ws('/', string(known_floors), subtype)",
}
_NUM_HASHED_FEATURES = 1024
_CELLS_PER_DEGREE = 16
# Pseudocount of zero-residual buildings that shrinks each cell's correction towards zero.
_CELL_PRIOR = 10


def predict_heights(buildings: DataFrame) -> DataFrame:
    """Return each building's ``id``, ``height``, holdout ``role`` and ``predicted_height``.

    Buildings with a positive height count as labelled, and the model is fitted only on their training split.
    Predictions are clamped to the range of training heights, and are null only if that split is empty.
    """
    df = buildings.select(
        "id",
        "height",
        holdout_role("id", col("height") > 0).alias("role"),
        "subtype",
        "class",
        "num_floors",
        geometry.area_m2("geometry").alias("footprint_m2"),
        *grid_cell(_CELLS_PER_DEGREE),
    )
    df = materialize(df, "height-inputs").selectExpr(
        "*",
        f"IF(role = '{TRAIN}', ln(height), NULL) AS label",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
    )
    min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return df.select(
            "id", "height", "role", exp(lit(min_label)).alias("predicted_height")
        )

    df = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    ).transform(df)
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        df.where("label IS NOT NULL")
    )
    scored = model.transform(df).select(
        "id", "height", "role", "cell_x", "cell_y", "label", "prediction"
    )
    correction = expr(
        f"sum(label - prediction) / (count(*) + {_CELL_PRIOR}) AS correction"
    )
    cell_corrections = (
        scored.where("label IS NOT NULL").groupBy("cell_x", "cell_y").agg(correction)
    )
    corrected = least(
        greatest(expr("prediction + coalesce(correction, 0)"), lit(min_label)),
        lit(max_label),
    )
    joined = lookup_join(scored, cell_corrections, ["cell_x", "cell_y"], "left")
    return joined.select(
        "id", "height", "role", exp(corrected).alias("predicted_height")
    )
