"""Store versions: dropping and replacing dates moves no other row."""

import datetime as dt
from collections import Counter

import pytest

from tidemark import schemas
from tidemark.plans import maintenance, versions
from tidemark.session import fresh_path

DAY = dt.date(2026, 4, 10)


def table(spark, path, dates, price=1.0):
    rows = [(None, "A", "v", k, price, 1.0, None, True, d) for k, d in enumerate(dates)]
    spark.createDataFrame(rows, schemas.STORED["trades"]).write.partitionBy("date").parquet(path)
    return spark.read.schema(schemas.STORED["trades"]).parquet(path)


def test_pruned_version_reads_what_is_left(spark):
    old, new, manifest = (fresh_path(spark, n) for n in ("old", "new", "manifest"))
    dates = [DAY - dt.timedelta(days=n) for n in (0, 3, 3, 4, 9)] + [None]
    rows = table(spark, old, dates)
    report = maintenance.retention_prune(spark, {"trades": (old, rows), "quotes": (old, rows.limit(0))}, DAY, 3, manifest)
    cutoff = DAY - dt.timedelta(days=3)
    assert sorted(map(tuple, report.collect())) == [("trades", DAY - dt.timedelta(days=n), 1, cutoff) for n in (9, 4)]
    kept = spark.read.schema(versions.MANIFEST).parquet(manifest)
    read = lambda m: Counter((r.date, r.price) for r in versions.read_version(spark, m, "trades", schemas.STORED["trades"]).collect())
    assert read(kept) == Counter({(DAY, 1.0): 1, (cutoff, 1.0): 2, (None, 1.0): 1})
    later = versions.list_dates("trades", new, table(spark, new, [cutoff], 2.0))
    assert read(versions.replace_dates(kept, later)) == Counter({(DAY, 1.0): 1, (cutoff, 2.0): 1, (None, 1.0): 1})
    assert read(kept)[cutoff, 1.0] == 2
    with pytest.raises(ValueError):
        versions.prune_dates(kept, DAY, -1)
