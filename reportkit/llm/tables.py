"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from reportkit.session import run_folder
from reportkit.sources.storage import fs_and_path

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows dealt by one of a join's keys stay where they are, instead of being dealt again by all of them.
SHARED_KEYS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, settings: dict[str, str] | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so neither a second use nor a lost executor
    computes the table again.  What the write shuffled is removed right after it.
    ``settings`` of the session hold for the write only.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "stored")
    settings = {CLEAN_UP: "true", **(settings or {})}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(folder)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(folder)
    _FOLDERS[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned and that nothing reads any more."""
    for table in tables:
        fs, path = fs_and_path(_FOLDERS.pop(table))
        fs.delete_dir(path)
