"""Session settings of the text jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from quarry import session

#: Rows sent to Python at a time; texts can be long.
BATCH_ROWS = "1000"


def prepare(spark: SparkSession) -> SparkSession:
    """The library's settings, small Arrow batches, and this package for Python workers.

    Workers that see the driver's disk import the package from where the driver found
    it.  On a cluster, install the package on the workers or ship it with ``--py-files``.
    """
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    root = os.path.dirname(os.path.dirname(os.path.abspath(session.__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return spark
