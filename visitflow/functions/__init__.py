"""Column expressions: JSON and Python-literal cells, whitespace, dates, numbers and
CSV fields. Each returns a ``Column`` built from Spark's own functions."""
