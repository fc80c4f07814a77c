"""Wrapper around the JTS geometry library bundled with Spark, used as an independent test oracle."""

from functools import reduce

from tests.support import plain

# JTS overlay operation codes.
INTERSECTION, UNION = 1, 2


class Jts:
    def __init__(self, spark):
        package = spark._jvm.org.locationtech.jts
        self.read = package.io.WKBReader().read
        self.overlay = package.operation.overlayng.OverlayNGRobust.overlay
        self.polygonizer = package.operation.polygonize.Polygonizer

    def intersection(self, a, b):
        return self.overlay(a, b, INTERSECTION)

    def covered_by(self, wkb_values):
        """Return the union of the polygons in the WKB values, applying the even-odd rule to each polygon."""
        polygons = [
            member
            for wkb in wkb_values
            for member in plain.members(plain.read(wkb))
            if member[0] == "POLYGON"
        ]
        faces = [face for polygon in polygons for face in self._faces(polygon)]
        return reduce(
            lambda a, b: self.overlay(a, b, UNION),
            faces,
            self.read(plain.wkb("POLYGON EMPTY")),
        )

    def _faces(self, polygon):
        wkb = plain.write(polygon)
        if (geometry := self.read(wkb)).isValid():
            return [geometry]
        polygonizer = self.polygonizer()
        polygonizer.add(
            self.overlay(geometry.getBoundary(), geometry.getBoundary(), UNION)
        )
        face_points = [
            (face, face.getInteriorPoint()) for face in polygonizer.getPolygons()
        ]
        return [
            f
            for f, p in face_points
            if plain.intersects(plain.write(("POINT", [[(p.getX(), p.getY())]])), wkb)
        ]
