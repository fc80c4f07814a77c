"""Predict a place's category from its name.

The model is a decision list (Yarowsky 1994): each feature (a word or a full name) maps to its most frequent
category, and the highest-confidence matching rule gives the prediction. The rules are stored in a DataFrame,
so the model scales with the vocabulary and the number of categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from mapweave.functions.text import normalize
from mapweave.models.holdout import TRAIN, holdout_role
from mapweave.operators.balance import lookup_join
from mapweave.storage import materialize

# Pseudocount of incorrect predictions added when computing a rule's confidence.
_SMOOTHING = 3

# Every place gets the empty-string feature, which acts as a default rule for the most frequent category.
_NAME_FEATURES_SQL = "array_distinct(array_compact(concat(array('', '=' || name), coalesce(split(name, ' '), array()))))"


def predict_categories(places: DataFrame) -> DataFrame:
    """Return each place's holdout ``role`` and ``predicted_category``, given ``id``, ``name`` and ``category``.

    The model is fitted only on the training split of the labelled places. Predictions are null only if that
    split is empty.
    """
    role = holdout_role("id", col("category").isNotNull()).alias("role")
    normalized = materialize(
        places.select("id", "category", role, normalize("name").alias("name")), "names"
    )
    name_features = normalized.selectExpr(
        "id", "category", "role", f"explode({_NAME_FEATURES_SQL}) AS cue"
    )
    rules = (
        name_features.where(col("role") == TRAIN)
        .groupBy("cue", "category")
        .count()
        .groupBy("cue")
        .agg(
            F.max(struct("count", "category")).alias("best"),
            F.sum("count").alias("seen"),
        )
        .selectExpr(
            "cue",
            f"struct(best.count / (seen + {_SMOOTHING}) AS reliability, best.category) AS rule",
        )
    )
    return (
        lookup_join(name_features, rules, "cue", "left")
        .groupBy("id", "category", "role")
        .agg(F.max("rule")["category"].alias("predicted_category"))
    )
