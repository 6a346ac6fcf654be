import os
import tempfile

from cinemetry.__main__ import main


def test_cli_writes_a_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(), "overview")
    main(["catalogue.find_movies_by_title_ci", small_dir, "--out", out, "--param", "title_upper=NIGHT"])
    assert spark.read.parquet(out).columns == ["movie_id", "title"]
