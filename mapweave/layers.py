"""Track a DataFrame's layer (theme and type) and the coordinate reference system (CRS) of its geometry.

Both are stored in column metadata, so they propagate through filters, projections and joins on a plain DataFrame.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

# The feature types of a release, by theme.
THEMES = {
    "addresses": ("address",),
    "buildings": ("building", "building_part"),
    "divisions": ("division", "division_area", "division_boundary"),
    "places": ("place",),
    "transportation": ("segment", "connector"),
    "base": ("infrastructure", "land", "land_cover", "land_use", "water"),
}
ALL_TYPES = "*"
PARTITION_COLUMNS = ("theme", "type")
LON_LAT_CRS = "EPSG:4326"

_LAYER_KEY, _CRS_KEY = "layer", "crs"
_FOLDER_NAME = re.compile(r"[\w.-]+")


@dataclass(frozen=True, order=True)
class Layer:
    """A single feature type within a theme, or all of the theme's types."""

    theme: str
    type: str

    @classmethod
    def of(cls, type: str | None, theme: str | None = None) -> "Layer":
        """Create a layer, inferring the theme for known types. A type of ``None`` or ``"*"`` selects all types."""
        type = ALL_TYPES if type is None else type
        if theme is None:
            theme = next(
                (name for name, types in THEMES.items() if type in types), None
            )
        if theme is None:
            subject = (
                "reading all types" if type == ALL_TYPES else f"unknown type {type!r}"
            )
            raise ValueError(f"{subject} needs a theme")
        if not _FOLDER_NAME.fullmatch(theme) or not (
            type == ALL_TYPES or _FOLDER_NAME.fullmatch(type)
        ):
            raise ValueError(
                f"theme {theme!r} and type {type!r} must be plain folder names"
            )
        return cls(theme, type)

    @classmethod
    def at(cls, partition_path: str) -> "Layer":
        """Parse the layer from a partition path ending in ``theme=<theme>/type=<type>``."""
        return cls(
            *(segment.partition("=")[2] for segment in partition_path.split("/")[-2:])
        )

    @property
    def is_whole_theme(self) -> bool:
        """Whether this layer includes every type in the theme."""
        return self.type == ALL_TYPES

    def types(self) -> list["Layer"]:
        """Expand this layer into one layer per feature type."""
        return (
            [Layer(self.theme, name) for name in THEMES.get(self.theme, ())]
            if self.is_whole_theme
            else [self]
        )

    def holds(self, other: "Layer") -> bool:
        """Return whether ``other`` is this layer or one of its types."""
        return self.theme == other.theme and self.type in (ALL_TYPES, other.type)

    def folder(self, root: str) -> str:
        """Return the layer's partition path under a release or extract root."""
        return f"{root.rstrip('/')}/theme={self.theme}/type={self.type}"


def named(name: str) -> Column:
    """Return the top-level column called ``name``, even if the name contains dots."""
    return expr(quoted(name))


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def with_layer(table: DataFrame, layer: Layer) -> DataFrame:
    """Tag every column with the layer, so the tag survives any projection that keeps at least one of them."""
    layer_metadata = {_LAYER_KEY: f"{layer.theme}/{layer.type}"}
    return table.select(
        [
            named(f.name).alias(f.name, metadata=f.metadata | layer_metadata)
            for f in table.schema
        ]
    )


def get_layer_tags(fields) -> set[str | None]:
    """Return the distinct layer tags of the given schema fields, including ``None`` if any field is untagged."""
    return {field.metadata.get(_LAYER_KEY) for field in fields}


def get_source_layers(table: DataFrame) -> set[Layer]:
    """Return a DataFrame's source layers: none, one, or several after a union.

    Uses the geometry column's tag, falling back to a tag shared by all columns, so a joined attribute never
    determines the layer. If projections dropped the tag, it is recovered from their input in the logical plan.
    """
    return _trace_plan_layers(
        table._jdf.queryExecution().analyzed(), _get_tagged_layer(table.schema)
    )


def layer_of(table: DataFrame) -> Layer | None:
    """Return the DataFrame's source layer if it has exactly one, otherwise ``None``."""
    layers = get_source_layers(table)
    return layers.pop() if len(layers) == 1 else None


def _get_tagged_layer(schema: StructType) -> Layer | None:
    for tags in (
        get_layer_tags(field for field in schema if field.name == "geometry"),
        get_layer_tags(schema),
    ):
        if len(tags) == 1 and (tag := tags.pop()):
            return Layer.of(*reversed(tag.split("/", 1)))
    return None


def _trace_plan_layers(step, marked: Layer | None) -> set[Layer]:
    children = [step.children().apply(i) for i in range(step.children().size())]
    child_layers = [
        _get_tagged_layer(StructType.fromJson(json.loads(child.schema().json())))
        for child in children
    ]
    if step.nodeName() == "Union" or (
        len(children) == 1 and marked in (None, child_layers[0])
    ):
        return set().union(*map(_trace_plan_layers, children, child_layers))
    return {marked} - {None}


def adopt_features(
    table: DataFrame, type: str | None, theme: str | None = None
) -> DataFrame:
    """Tag any query result as a feature layer so that it can be saved as one.

    A DataFrame with a single source layer, already tagged on its geometry or on all columns, is returned unchanged.
    """
    require_table(table)
    if _get_tagged_layer(table.schema) and layer_of(table):
        return table
    untagged_columns = [
        named(f.name).alias(f.name, metadata=f.metadata | {_LAYER_KEY: ""})
        for f in table.schema
    ]
    return with_layer(table.select(untagged_columns), Layer.of(type, theme))


def stating_layer(table: DataFrame) -> DataFrame:
    """Fill missing or null ``theme`` and ``type`` columns from the DataFrame's layer, where known."""
    layer = layer_of(table)
    defaults = (
        {name: lit(value) for name, value in vars(layer).items() if value != ALL_TYPES}
        if layer
        else {}
    )
    filled = {
        name: coalesce(name, value) if name in table.columns else value
        for name, value in defaults.items()
    }
    return table.withColumns(filled)


def require_table(value: object) -> None:
    """Raise ``TypeError`` unless ``value`` is a Spark DataFrame."""
    if not isinstance(value, DataFrame):
        raise TypeError(f"expected a Spark DataFrame, not {type(value).__name__}")


def with_crs(
    table: DataFrame, crs: int | str = LON_LAT_CRS, column: str = "geometry"
) -> DataFrame:
    """Tag a geometry column with a CRS, given by name or EPSG code, for export.

    Only metadata changes; geometries are not reprojected. A DataFrame without the column is returned unchanged.
    """
    if column not in table.columns:
        return table
    crs_name = f"EPSG:{crs}" if isinstance(crs, int) else crs
    return table.withMetadata(
        column, table.schema[column].metadata | {_CRS_KEY: crs_name}
    )


def crs_of(table: DataFrame, column: str = "geometry") -> str | None:
    """Return the CRS tag of a geometry column, or ``None`` if the column or tag is missing."""
    return (
        table.schema[column].metadata.get(_CRS_KEY) if column in table.columns else None
    )


def require_geometry(*tables: DataFrame, stated: Iterable[str] = ()) -> None:
    """Refuse tables that lack a WKB ``geometry`` column, or whose coordinate systems and the ``stated`` ones differ.

    A table without a label is in longitude and latitude.
    """
    for table in tables:
        if dict(table.dtypes).get("geometry") != "binary":
            raise ValueError(
                f"expected a binary 'geometry' column among {table.columns}"
            )
    crs_names = {crs_of(table) or LON_LAT_CRS for table in tables} | set(stated)
    if len(crs_names) > 1:
        raise ValueError(
            f"coordinate systems differ: {' and '.join(sorted(crs_names))}; reproject one side first"
        )
