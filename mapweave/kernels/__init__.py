"""NumPy helpers that run inside Spark tasks, on one Arrow batch at a time.

They cover only what Spark SQL cannot express: decoding binary geometry and exact planar arithmetic.
Candidate pair generation, grouping and iteration run as Spark jobs in :mod:`mapweave.operators`.
"""
