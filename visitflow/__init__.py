"""visitflow: turn raw web-analytics visit exports into clean, analysable tables on Spark.

Step one (expansion) reads visit rows whose cells hold JSON or Python-literal text,
flattens them into named values, and routes visits with unusually many hits to their
own output. Step two (cleaning) normalises whitespace, dates and small categories in a
wide visit table, counts invalid numbers and outliers, and profiles the result. Both
steps are plain DataFrame transformations, so Catalyst plans them and executors run
them; only column names and small per-column statistics reach the Spark driver.
"""

from visitflow.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
