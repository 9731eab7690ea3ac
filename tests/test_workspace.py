"""Jobs write under the session's shared checkpoint folder, never reusing a path."""

from sparktally.plans.workspace import new_dir, shared_dir


def test_new_folders_live_under_the_checkpoint_dir(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    first, second = new_dir(spark, "job"), new_dir(spark, "job")
    assert first.startswith(base.rstrip("/") + "/job-") and second.startswith(base.rstrip("/") + "/job-")
    assert first != second
