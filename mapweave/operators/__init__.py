"""DataFrame-to-DataFrame operators that Spark lacks: spatial filters and joins, proximity, overlay, graphs."""
