"""Compile the models' Java UDFs and register them with a Spark session, which distributes them to executors."""

import logging
import subprocess
import tempfile
import threading
from functools import cache
from importlib.resources import as_file, files
from pathlib import Path
from typing import IO
from zipfile import ZipFile

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, struct

from tillhouse.models.boosting import BoostingSettings

log = logging.getLogger(__name__)

JAVA_TREES_CONF = "spark.tillhouse.javaTrees"
BACKTEST = "tillhouse_boosted_backtest"
FORECAST = "tillhouse_boosted_forecast"
_UDF_CLASSES = {
    BACKTEST: "tillhouse.models.BoostedTrees$Backtest",
    FORECAST: "tillhouse.models.BoostedTrees$Forecast",
}
# Spark launches its JVMs with the Vector API module enabled.
_COMPILER_OPTIONS = (
    "--add-modules=jdk.incubator.vector",
    "-proc:none",
    "-J-XX:TieredStopAtLevel=1",
)
_registration_lock = threading.Lock()


def can_fit(spark: SparkSession, settings: BoostingSettings) -> bool:
    """Return whether the Java UDFs are enabled, available and support these settings.

    The UDFs are compiled and registered on first use, which requires a JDK.
    """
    if (
        settings.bins is None
        or spark.conf.get(JAVA_TREES_CONF, "true").lower() != "true"
    ):
        return False
    with _registration_lock:
        if all(map(spark.catalog.functionExists, _UDF_CLASSES)):
            return True
        system = spark._jvm.java.lang.System
        jar = _compile(
            system.getProperty("java.home"), system.getProperty("java.class.path")
        )
        if jar is None:
            return False
        spark.sql("ADD JAR {jar}", jar=Path(jar.name).as_uri())
        for name, java_class in _UDF_CLASSES.items():
            spark.udf.registerJavaFunction(name, java_class, "array<double>")
        return True


def settings_to_struct(settings: BoostingSettings, skipped_rows: int = 0) -> Column:
    """Build the settings struct for the Java UDFs. Training excludes the first ``skipped_rows`` rows of each series."""
    fields = {
        name: getattr(settings, name)
        for name in ("trees", "depth", "learning_rate", "subsample", "bins")
    }
    fields |= {"log_target": bool(settings.log_target), "skipped_rows": skipped_rows}
    for name, state_value in np.random.PCG64(settings.seed).state["state"].items():
        fields[f"{name}_high"], fields[f"{name}_low"] = np.frombuffer(
            state_value.to_bytes(16), ">i8"
        ).tolist()
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


@cache
def _compile(java_home: str, class_path: str) -> IO[bytes] | None:
    """Compile the UDFs into a temporary JAR that exists until the process exits. Return None if compilation fails."""
    with tempfile.TemporaryDirectory() as build_dir, as_file(
        files(__package__) / "BoostedTrees.java"
    ) as source:
        command = [
            Path(java_home, "bin", "javac"),
            *_COMPILER_OPTIONS,
            "-cp",
            class_path,
            "-d",
            build_dir,
            source,
        ]
        try:
            subprocess.run(command, capture_output=True, text=True, check=True)
        except (OSError, subprocess.CalledProcessError) as error:
            log.warning(
                "Boosted trees are grown by NumPy, which is slower: %s",
                getattr(error, "stderr", error),
            )
            return None
        jar = tempfile.NamedTemporaryFile(
            prefix="tillhouse-", suffix=".jar", buffering=0
        )
        with ZipFile(jar, "w") as archive:
            for path in Path(build_dir).rglob("*.class"):
                archive.write(path, path.relative_to(build_dir))
        return jar
