"""Loading the stored flight tables and choosing scratch locations.

Tables are stored as Parquet named ``flights``, ``airlines``, ``airports`` and
``risks`` under one folder.  Each can be a single file ``<name>.parquet`` or a
folder of part files with that name.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Raw flight columns the analyses use, with their types, in feed order.
RAW_FLIGHT_TYPES = (
    ("YEAR", "int"),
    ("MONTH", "int"),
    ("DAY_OF_WEEK", "int"),
    ("AIRLINE", "string"),
    ("ORIGIN_AIRPORT", "string"),
    ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "int"),
    ("DEPARTURE_DELAY", "double"),
    ("ARRIVAL_DELAY", "double"),
    ("DISTANCE", "string"),
    ("CANCELLED", "int"),
    ("DIVERTED", "int"),
    ("CANCELLATION_REASON", "string"),
    ("AIRLINE_DELAY", "double"),
    ("WEATHER_DELAY", "double"),
    ("LATE_AIRCRAFT_DELAY", "double"),
    ("AIR_SYSTEM_DELAY", "double"),
    ("SECURITY_DELAY", "double"),
)

AIRPORT_TYPES = (
    ("IATA_CODE", "string"),
    ("AIRPORT", "string"),
    ("CITY", "string"),
    ("STATE", "string"),
    ("LATITUDE", "double"),
    ("LONGITUDE", "double"),
)

AIRLINE_TYPES = (("IATA_CODE", "string"), ("AIRLINE", "string"))


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def read_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def read_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risks")


def hadoop_path(spark: SparkSession, path: str):
    """``(file system, path)`` as Spark itself resolves the path, wherever it is stored."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, target = hadoop_path(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    When the setting is present it is used as given.  Otherwise the
    SparkContext's checkpoint folder is used if one was set earlier in this
    application; failing that, on a local master only, a fresh temporary
    folder becomes the checkpoint folder, so local runs and tests work
    unchanged.  On a cluster the setting must name shared storage; a
    node-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir()


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
