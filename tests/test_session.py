from frameweave.session import scratch_path, shared_dir


def test_scratch_paths_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(base + "/frameweave/job-") and b.startswith(base + "/frameweave/job-")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert base == configured.rstrip("/")
