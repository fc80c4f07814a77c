"""A longitude/latitude bounding box for spatial queries."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from numbers import Real

BOUNDS = ("xmin", "ymin", "xmax", "ymax")

# Schema of a bounding box column. The field order matches the release schema.
BOX_TYPE = "struct<xmin: double, xmax: double, ymin: double, ymax: double>"

# User-supplied bounds are rounded to this many decimal places.
_DECIMALS = 10


@dataclass(frozen=True, kw_only=True)
class Box:
    """A bounding box with inclusive bounds. It may have zero width or height, and never crosses the antimeridian."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def __post_init__(self):
        for name in BOUNDS:
            value = getattr(self, name)
            if not isinstance(value, Real) or math.isnan(value):
                raise ValueError(f"box bound {name} must be a number, not {value!r}")
        if self.xmin > self.xmax or self.ymin > self.ymax:
            raise ValueError(
                f"{self} is inverted; use two shapes for an area across longitude 180"
            )

    @classmethod
    def from_bounds(cls, bounds: Mapping[str, float]) -> "Box":
        """Build a box from a mapping of the four named bounds, validating and rounding them."""
        unrounded = cls(**{name: bounds.get(name) for name in BOUNDS})
        return cls(
            **{
                name: round(float(getattr(unrounded, name)), _DECIMALS)
                for name in BOUNDS
            }
        )
