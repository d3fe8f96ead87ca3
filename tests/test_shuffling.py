from tabkiln.primitives import sampling


def test_duplicate_detection_hashes_only_sampled_rows(spark, monkeypatch):
    hash_calls = spark.sparkContext.accumulator(0)
    spark.udf.register(
        "counted_hash", lambda row: hash_calls.add(1) or int(row[0]), "bigint"
    )
    monkeypatch.setattr(sampling, "fingerprint", "counted_hash({})".format)
    monkeypatch.setattr(sampling, "ROWS_IN_ONE_PARTITION", 5000)
    assert (
        sampling.shuffle_rows(spark.range(0, 20_000, 1, 1), ["id"], seed=1)
        .distinct()
        .count()
        == 20_000
    )
    assert 20_000 < hash_calls.value < 25_000
