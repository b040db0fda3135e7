"""Column expressions: text cleanup, codes, numbers, points and polygons."""
