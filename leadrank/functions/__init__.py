"""Column expressions: label normalisation, encodings, ratios, bands and hashing.

Every helper returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation.
"""
