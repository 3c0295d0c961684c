"""Made-up documents for the tests: random words, copies and odd rows."""

import random
from contextlib import contextmanager

SCHEMA = "doc_id long, text string, lang string, source string"


def words(n, seed, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, partitions=3):
    """One row per text, numbered from 0; odd columns are filled with a constant."""
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions, "doc_id")


def in_files(spark, texts, folder):
    """The same documents, read from eight files."""
    documents(spark, texts).repartition(8).write.parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents")


@contextmanager
def cut_otherwise(spark):
    """Scans make a partition of each small file, as they do when there are more cores."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
