"""The clustered sales layout on the given tables: nothing changes, files are even, and searches skip files."""


def test_an_empty_table_has_no_files_to_read(spark, scratch):
    from shelfwise.sources import layout
    rows = spark.createDataFrame([], "a string, b string")
    layout.write_clustered(rows, ["a", "b"], f"{scratch}/none", 4)
    assert {(r.distinct_values, r.read_share) for r in layout.read_shares(spark, f"{scratch}/none", ["a", "b"]).collect()} == {(0, None)}


def test_texts_are_compared_among_distinct_values_only(spark, scratch):
    """A task that compares text sorts all its rows first, so the rows it gets must not grow with the table."""
    from shelfwise.sources import layout
    rows = spark.range(20000).selectExpr("cast(id % 5 as string) a")
    layout.write_clustered(rows, ["a"], f"{scratch}/few", 2)
    (found,) = layout.read_shares(spark, f"{scratch}/few", ["a"]).collect()
    assert found.distinct_values == 5 and found.files == 2
    assert layout.file_values(spark.read.parquet(f"{scratch}/few"), "a").count() <= 10
