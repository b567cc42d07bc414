"""Customer versions worked out by hand, and clean-up of stored tables beside readers and writers."""

import datetime as dt
import os

import pytest

from tessera.plans import silver
from tessera.sources.sinks import Change, TableStore

COLUMNS = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"


def test_customer_versions(spark):
    day = lambda n: dt.date(2014, 5, n)
    sent = [
        (1, "A1", "Ann", "Lee", "S", "F", day(1)),
        (1, "A1", " Ann ", "Lee", "s", "F", day(4)),  # the same once cleansed
        (1, "A1", "Ann", "Poe", "M", "F", day(9)),
        (1, "A1", "Ann", "Lee", "M", "F", day(9)),  # of one date the greatest row counts
        (1, "A1", "Ann", "Lee", "S", "F", day(12)),  # back to an earlier state: a version of its own
        (2, None, None, None, None, None, None),
        (2, None, "Bo", None, None, None, day(3)),
        (3, "C3", "Cy", None, None, "M", day(2)),
        (None, "D4", "Di", None, None, None, day(2)),
    ]
    expected = [
        (1, 1, "A1", "Ann", "Lee", "SINGLE", "FEMALE", day(1), day(8)),
        (1, 2, "A1", "Ann", "Poe", "MARRIED", "FEMALE", day(9), day(11)),
        (1, 3, "A1", "Ann", "Lee", "SINGLE", "FEMALE", day(12), None),
        (2, 1, None, None, None, "UNKNOWN", "UNKNOWN", None, day(2)),
        (2, 2, None, "Bo", None, "UNKNOWN", "UNKNOWN", day(3), None),
        (3, 1, "C3", "Cy", None, "UNKNOWN", "MALE", day(2), None),
    ]
    for rows in (sent, sent[::-1] + sent):  # late and resent rows change nothing
        found = silver.customer_history(spark.createDataFrame(rows, COLUMNS)).orderBy("cst_id", "version_no").collect()
        assert [tuple(row) for row in found] == expected
    assert silver.customer_history(spark.createDataFrame([], COLUMNS)).count() == 0


def folders(root, table):
    return sorted(name for name in os.listdir(f"{root}/upkeep/{table}") if name.startswith("v="))


def test_clean_up_spares_readers_and_writers(spark, scratch):
    store = TableStore(spark, scratch)
    for rows in (3, 4):
        store.write(spark.range(rows), "upkeep", "t")
    with store.reading() as reader:
        for rows in (5, 6):
            store.write(spark.range(rows), "upkeep", "t")
        writing = Change(store)
        writing.replace(spark.range(7), "upkeep", "t")
        with pytest.raises(ZeroDivisionError), store.change() as failed:
            failed.replace(spark.range(8), "upkeep", "t")
            raise ZeroDivisionError
        assert len(folders(scratch, "t")) == 6
        assert len(store.clean_up()) == 3  # the first, the third and that of the failed change
        assert reader.read("upkeep", "t").count() == 4 and spark.table("upkeep.t").count() == 6
    writing.commit()
    writing.ended = True
    assert len(store.clean_up()) == 2 and len(folders(scratch, "t")) == 1
    assert spark.table("upkeep.t").count() == store.read("upkeep", "t").count() == 7
    assert store.clean_up() == []


def test_disk_use_stays_bounded(spark, scratch):
    store = TableStore(spark, scratch)
    for _ in range(10):
        store.write(spark.range(5), "upkeep", "t")
        store.clean_up()
        assert len(folders(scratch, "t")) == 1


def test_folders_of_other_runs_are_listed_not_deleted(spark, scratch):
    for rows in (3, 4):
        TableStore(spark, scratch).write(spark.range(rows), "upkeep", "t")
    later = TableStore(spark, scratch)
    assert later.clean_up() == [] and len(folders(scratch, "t")) == 2
    assert [os.path.basename(folder) for folder in later.outdated()] == folders(scratch, "t")[:1]
    with TableStore(spark, scratch).reading(at_most=dt.timedelta(0)):  # its time is over at once
        later.write(spark.range(5), "upkeep", "t")
        assert len(later.outdated()) == 2
