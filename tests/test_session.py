"""Session helpers: the shared folder comes from the session, run folders are fresh, and a
materialized table holds exactly the rows it was given."""


from lumenflow.session import checkpoint_root, materialize, run_dir


def test_shared_folder_is_read_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and all(x.startswith(checkpoint_root(spark) + "/job/") for x in (a, b))
    assert a.startswith(checkpoint_root(spark))


def test_materialize_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "k long, v string")
    back = materialize(df, "materialize-test")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert back.schema == df.schema
