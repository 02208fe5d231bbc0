import os

from quarry.__main__ import main


def test_runs_a_job_into_a_new_folder(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "ticker_summary")
    main(["prices.ticker_summary", sf_small, out])
    got = spark.read.parquet(out)
    assert got.columns[0] == "ticker" and got.count() > 0
