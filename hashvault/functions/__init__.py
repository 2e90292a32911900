"""Column expressions: hash keys, hashdiffs, surrogate keys."""
