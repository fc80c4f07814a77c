"""Column functions for geometries, bounding boxes, positions and text."""
