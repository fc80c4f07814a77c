"""Grid prefilter that drops features far from all given shapes before any shuffling or decoding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    sequence,
    when,
    xxhash64,
)

from mapweave.functions.boxes import is_complete
from mapweave.settings import get_broadcast_limit
from mapweave.storage import materialize

# Cell widths from about 100 metres to the whole world. Powers of two divide coordinates without rounding error.
_WIDTHS = [2.0**power for power in range(-10, 10)]
_CELL_BYTES = 64
_CELLS_PER_SHAPE = 64

# Sentinel join key for features that are too large for one cell or have no bbox. It always counts as occupied.
_ANYWHERE = 0


class OccupiedCells:
    """The grid cells near any ``bbox`` in ``shapes``, on the finest grid guaranteed to fit the broadcast limit."""

    def __init__(self, shapes: DataFrame):
        boxes = shapes.where(is_complete()).select("bbox.*")
        self.width = _finest_width(boxes)
        if self.width:
            # Features are keyed by their lower-left corner, so include the preceding cell on each axis.
            for axis in "xy":
                first, last = (
                    floor(col(axis + end) / self.width) for end in ("min", "max")
                )
                boxes = boxes.withColumn(axis, explode(sequence(first - 1, last)))
            sentinel_df = shapes.sparkSession.range(_ANYWHERE, _ANYWHERE + 1, 1, 1)
            cells = boxes.select(xxhash64("x", "y").alias("_occupied")).union(
                sentinel_df
            )
            self.cells = materialize(cells.distinct(), "occupied-cells")

    def narrow(self, features: DataFrame) -> DataFrame:
        """Filter out features whose stored bounding box lies in unoccupied cells."""
        if not self.width or "bbox" not in features.columns:
            return features
        west, east, south, north = (
            floor(col(f"bbox.{b}") / self.width)
            for b in ("xmin", "xmax", "ymin", "ymax")
        )
        is_small = (east - west <= 1) & (north - south <= 1)
        keyed = features.withColumn(
            "_occupied", when(is_small, xxhash64(west, south)).otherwise(_ANYWHERE)
        )
        return keyed.join(broadcast(self.cells), "_occupied", "left_semi").drop(
            "_occupied"
        )


def _finest_width(boxes: DataFrame) -> float | None:
    """Return the smallest cell width within the broadcast and cells-per-shape limits, or None.

    The occupied cell count is bounded by both the sum of per-box cell counts and the cell count of the total extent.
    """
    max_cells = get_broadcast_limit(boxes.sparkSession) // _CELL_BYTES

    def fits_sql(width: float) -> str:
        box_cells = (
            f"sum(((xmax - xmin) / {width}D + 3) * ((ymax - ymin) / {width}D + 3))"
        )
        extent_cells = f"((max(xmax) - min(xmin)) / {width}D + 3) * ((max(ymax) - min(ymin)) / {width}D + 3)"
        return f"{box_cells} <= {_CELLS_PER_SHAPE} * count(*) AND least({box_cells}, {extent_cells}) <= {max_cells}"

    return next(
        (
            width
            for width, ok in zip(
                _WIDTHS, boxes.selectExpr(*map(fits_sql, _WIDTHS)).first()
            )
            if ok
        ),
        None,
    )
