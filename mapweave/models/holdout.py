"""Deterministic train/test split of labelled rows for holdout evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import when, xxhash64

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def holdout_role(key: str, is_labelled: Column, test_fraction: float = 0.2) -> Column:
    """Assign ``train``, ``test`` or ``unlabelled``. A labelled row's split depends only on the hash of its key."""
    uniform_hash = xxhash64(key) / 2.0**64 + 0.5
    return when(
        is_labelled, when(uniform_hash < test_fraction, TEST).otherwise(TRAIN)
    ).otherwise(UNLABELLED)
