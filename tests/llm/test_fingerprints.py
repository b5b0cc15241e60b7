"""Fingerprints of whole texts: what the work leaves on disk."""

from tambo.llm import fingerprints


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_shuffled_texts_are_deleted_once_fingerprints_are_stored(spark, tmp_path):
    rows = [(i, f"text {i} " + "of some words " * (i % 7)) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    before = shuffle_files(spark)
    found = fingerprints.document_fingerprints(spark, str(tmp_path))
    assert shuffle_files(spark) <= before
    assert found.count() == 200
