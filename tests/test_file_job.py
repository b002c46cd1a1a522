"""The file-to-file job over small files made up for the test: every output is read back."""

import csv
import glob
from pathlib import Path
from visitflow.session import checkpoint_root, discard, stored

HEADER = "visit_id,visit_date,channel,revenue,device,hits"
HITS = '"[{""page"": {""path"": ""/A""}}' + ', {""type"": ""X""}' * 3 + ']"'


def write(folder, name, lines):
    (folder / f"file={name}").mkdir(parents=True)
    (folder / f"file={name}" / "part.csv").write_text("\n".join([HEADER, *lines]) + "\n")


def wide(path):
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, newline="") as source:
            rows += list(csv.DictReader(source))
    return rows


def test_discard_leaves_files_that_it_did_not_store(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.range(3).write.parquet(given)
    kept = stored(spark.range(3), "kept")
    both = stored(spark.range(5), "both")
    discard(spark.read.parquet(given).union(both))
    assert spark.read.parquet(given).count() == kept.count() == 3
    assert not any(Path(checkpoint_root(spark)).glob("both-*"))
