import os

from quarry import session


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    a = session.work_dir(spark, "job")
    b = session.work_dir(spark, "job")
    assert a != b and os.path.basename(a).startswith("job-")
    base = session._configured_base(spark)
    assert a.startswith(base.rstrip("/"))


def test_local_session_without_a_checkpoint_folder_gets_one(spark, monkeypatch):
    calls = []
    real = spark.sparkContext.setCheckpointDir
    monkeypatch.setattr(session, "_configured_base", lambda s: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda d: (calls.append(d), real(d)))
    path = session.work_dir(spark, "job")
    assert calls and os.path.isdir(calls[0]) and os.path.basename(path).startswith("job-")
