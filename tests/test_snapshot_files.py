"""JSON-lines snapshot files as a stream; all lines are made up."""

from __future__ import annotations

import os

from atlaspark.session import local_path, new_work_dir
from atlaspark.streaming import jobs


def test_several_tasks_type_one_file_with_its_line_numbers(spark):
    base = new_work_dir(spark, "snapshot_files")
    landing, out, progress = f"{base}/landing", f"{base}/out", f"{base}/progress"
    os.makedirs(local_path(f"{landing}/dt=1"))
    texts = {name: ["" if k % 7 == 3 else "[1," if k % 50 == 4 else f'{{"cca3": "{name}{k}"}}' for k in range(n)] for name, n in (("a b+", 3000), ("c", 1), ("d", 400))}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for name, lines in texts.items():  # each on a restarted query
            with open(local_path(f"{landing}/dt=1/{name}.json"), "w", encoding="utf-8") as file:
                file.write("\n".join(lines) + "\n")
            jobs.await_all(jobs.start_snapshot_lines(spark, landing, out, progress))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = jobs.read_snapshot_lines(spark, out)
    want = [(f"dt=1/{name}.json", k + 1, None if line == "[1," else f"{name}{k}", line == "[1,") for name, lines in texts.items() for k, line in enumerate(lines) if line]
    assert sorted((r.file_name, r.line_no, r.cca3, r.corrupt) for r in got.collect()) == sorted(want, key=lambda r: r[:2])
    assert got.where("file_name = 'dt=1/a b+.json'").selectExpr("_metadata.file_path").distinct().count() > 5
