"""A versioned Parquet table for postings.

Layout below ``root``::

    v000001/load_id=base/part-*.parquet
    v000001/load_id=run-150/part-*.parquet
    v000002/...                      # written by a replace, then current

* **Appends** go to their own ``load_id`` partition of the current version and
  are written with dynamic partition overwrite, so repeating an append with the
  same key (a retried task, a replayed stream batch) rewrites that partition
  instead of adding rows twice.
* **Replacements** (dedup, flag merges, clearing) write a whole new version.
  A version becomes current only once its ``_SUCCESS`` marker exists, so the
  old table stays readable until the new one is complete, and a failed write
  leaves the old one current. A Parquet table cannot be overwritten from
  itself; a new version never is.

A store may start from a table that lies elsewhere (``base``). That table is read in
place and never written: appends go to version 0, beside it, and the first
replacement writes version 1.

Readers always apply the declared schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrawl import schemas
from jobtrawl.session import fresh_work_dir

LOAD_ID = "load_id"
BASE_LOAD = "base"


class PostingsStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = schemas.OPEN_POSITIONS,
                 base: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self._stored_schema = T.StructType(schema.fields + [T.StructField(LOAD_ID, T.StringType())])

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        sc = self.spark.sparkContext
        jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath

    def _versions(self, finished: bool = True) -> list[int]:
        """Version numbers; with ``finished=False`` also those of writes that died."""
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
                if not finished or fs.exists(self._fs_path(f"{self.root}/{name}/_SUCCESS")[1]):
                    done.append(int(name[1:]))
        return sorted(done)

    def _version_path(self, n: int) -> str:
        return f"{self.root}/v{n:06d}"

    def current_path(self) -> str:
        versions = self._versions()
        if not versions and self.base is None:
            raise FileNotFoundError(f"no committed version below {self.root}")
        return self._version_path(versions[-1] if versions else 0)

    def exists(self) -> bool:
        return self.base is not None or bool(self._versions())

    # -- reads -----------------------------------------------------------
    def read(self, with_load_id: bool = False) -> DataFrame:
        path = self.current_path()
        cols = self.columns + ([LOAD_ID] if with_load_id else [])
        in_place = None
        if path == self._version_path(0):
            in_place = self.base.withColumn(LOAD_ID, F.lit(BASE_LOAD)).select(*cols)
            fs, folder = self._fs_path(path)
            if not fs.exists(folder):
                return in_place
        df = (self.spark.read.schema(self._stored_schema)
              .option("basePath", path).parquet(path)).select(*cols)
        return df if in_place is None else in_place.unionByName(df)

    def read_load(self, load_key: str) -> DataFrame:
        return self.read(with_load_id=True).where(F.col(LOAD_ID) == load_key).select(*self.columns)

    def read_other_loads(self, load_key: str) -> DataFrame:
        """The table as it is without the rows of one load, with load ids."""
        return self.read(with_load_id=True).where(F.col(LOAD_ID) != load_key)

    # -- writes ----------------------------------------------------------
    def _write_version(self, df: DataFrame, load_key: str = BASE_LOAD) -> str:
        versions = self._versions(finished=False)
        path = self._version_path((versions[-1] + 1) if versions else 1)
        load = F.col(LOAD_ID) if LOAD_ID in df.columns else F.lit(load_key)
        (df.select(*self.columns, load.alias(LOAD_ID))
         .write.mode("errorifexists").partitionBy(LOAD_ID).parquet(path))
        return path

    def create(self, df: DataFrame) -> str:
        """Start the table from ``df`` as its base load."""
        if self.exists():
            raise FileExistsError(f"table already exists below {self.root}")
        return self._write_version(df)

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as a new version; it becomes current on success.

        Rows read with their load id keep it, so that a replayed append still
        finds and replaces its own rows."""
        return self._write_version(df)

    def clear(self) -> str:
        """Replace the table by an empty one with the same schema."""
        empty = self.spark.createDataFrame([], self.schema)
        return self._write_version(empty)

    def append(self, df: DataFrame, load_key: str) -> None:
        """Append ``df`` under ``load_key``; repeating a key replaces its rows."""
        if load_key == BASE_LOAD:
            raise ValueError("the base load is written by create()")
        (df.select(*self.columns).withColumn(LOAD_ID, F.lit(load_key))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_ID).parquet(self.current_path()))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (which must be new) and
    return the table read back with the same schema."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_step(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a stored table of its own, for a step that later ones go on from. Spark plans those by the size of the
    files. After ``checkpoint()`` it would keep the size that it guessed for the step: in a loop of joins that number
    grows without end until planning takes all of the driver's memory."""
    return write_table(df, fresh_work_dir(df.sparkSession, job))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` exists)."""
    sc = spark.sparkContext
    marker = sc._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return bool(marker.getFileSystem(sc._jsc.hadoopConfiguration()).exists(marker))


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run already committed it
    there, and return what is stored. A replayed step thus reuses the first
    result instead of recomputing it against state that has moved on."""
    spark = df.sparkSession
    if not is_committed(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
