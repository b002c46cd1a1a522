"""End-to-end plans: step one (expansion), step two (cleaning), export files, and
ready-to-run jobs over a folder of Parquet tables."""
