"""Table writers: partitioned appends, idempotent appends, quarantine and versioned state.

Plain Parquet has no transactional merge, so keyed state is kept in parts with
numbered versions: a merge reads the newest version of the parts it touches,
folds the new rows in and writes only those parts.  Writing the same version
again overwrites it, so a retried micro-batch leaves the same table behind.
Appends are idempotent on a key through an anti join with what is stored.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake.operators.analytics import yyyymm

STATE_PARTS = 64


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path that no table has yet, in the folder that driver and executors share."""
    local = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if local and not spark.conf.get("spark.checkpoint.dir", None):  # one machine: any local folder is shared by all of its tasks
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="dexlake-tables-"))
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that a pattern names."""
    p, fs = _hadoop_path(spark, pattern)
    return [str(st.getPath().toString()) for st in fs.globStatus(p) or []]


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a path."""
    p, fs = _hadoop_path(spark, path)
    return fs.getContentSummary(p).getLength()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def write_trades(trades: DataFrame, path: str, mode: str = "append") -> None:
    """Trade fact files partitioned by year-month of ``ts``, rows sorted by mint, curve and time in each file.

    Each task sorts its own rows by (month, mint, curve, time) and writes one
    file per month it holds; no shuffle is added, so a month is never funnelled
    through one task and a hot mint never lands whole on one writer.
    """
    (
        trades.withColumn("yyyymm", yyyymm(F.col("ts")))
        .sortWithinPartitions("yyyymm", "mint", "bonding_curve", "ts")
        .write.mode(mode)
        .partitionBy("yyyymm")
        .parquet(path)
    )


def new_rows(spark: SparkSession, rows: DataFrame, path: str, key: str | list[str], among: Column | None = None) -> DataFrame:
    """Rows of ``rows`` whose ``key`` the table at ``path`` does not hold yet.

    ``among`` narrows the stored rows to compare with, best by a partition column.
    """
    if not exists(spark, path):
        return rows
    keys = [key] if isinstance(key, str) else key
    stored = spark.read.schema(rows.schema).parquet(path)
    return rows.join((stored if among is None else stored.where(among)).select(*keys), keys, "left_anti")


def write_quarantine(rejects: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Rejected input rows with their reason; a batch id makes the write replace that batch's rows."""
    if batch_id is None:
        rejects.write.mode("append").parquet(path)
    else:
        rejects.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


class KeyedState:
    """Keyed state in parts, of which a write replaces only those that its rows belong to.

    Version ``n`` (``<path>/v=<n>/part=<p>``) holds the whole new content of the
    parts it touched; the state is the newest version of each part.  Writing a
    version again starts from the versions below it, so it gives the same rows.
    Versions that this object wrote are deleted once two newer ones replace them.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self._written: set[tuple[int, str]] = set()

    def _versions(self, below: int | None) -> dict[str, list[int]]:
        """Complete versions of each part, ascending."""
        root, fs = _hadoop_path(self.spark, self.path)
        if not fs.exists(root):
            return {}

        def found(pattern: str) -> list[str]:
            return matching(self.spark, f"{self.path}/{pattern}")

        complete = {path.split("/")[-2] for path in found("v=*/_SUCCESS")}
        versions: dict[str, list[int]] = {}
        for path in found("v=*/part=*"):
            version, part = path.split("/")[-2:]
            if version in complete and (below is None or int(version[2:]) < below):
                versions.setdefault(part, []).append(int(version[2:]))
        return {part: sorted(numbers) for part, numbers in versions.items()}

    def read(self, below: int | None = None, parts: list | None = None) -> DataFrame | None:
        """The state before version ``below`` (default: the newest), of some or all parts; None when there is none."""
        newest = {part: numbers[-1] for part, numbers in self._versions(below).items()}
        if parts is not None:
            newest = {part: n for part, n in newest.items() if part in {f"part={p}" for p in parts}}
        if not newest:
            return None
        return self.spark.read.parquet(*[f"{self.path}/v={n}/{part}" for part, n in sorted(newest.items())])

    def merge(self, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> None:
        """Write version ``version``: the parts that ``incoming`` touches, each as ``merge(previous, incoming)``."""
        incoming = incoming.persist()
        try:
            touched = [row[0] for row in incoming.select(self.part).distinct().collect()]  # numbers of parts, not keys
            previous = self.read(version, touched)
            out = incoming if previous is None else merge(previous, incoming)
            out = out.withColumn("part", self.part).repartition("part")
            out.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/v={version}")
        finally:
            incoming.unpersist()
        self._written |= {(version, f"part={p}") for p in touched}
        for part, numbers in self._versions(None).items():
            for old in numbers[:-2]:
                if (old, part) in self._written:
                    path, fs = _hadoop_path(self.spark, f"{self.path}/v={old}/{part}")
                    fs.delete(path, True)
                    self._written.discard((old, part))


def hashed(key: str, parts: int = STATE_PARTS) -> Column:
    """Part of a key; the number of parts must stay the same for the life of a table."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
