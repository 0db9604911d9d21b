from __future__ import annotations

import os
import uuid

import pytest

from gradframe.runtime import BROADCAST_BYTES_SETTING, build_session
from tests.support import odd_tables
from tests.support.frames import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "gradframe-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Loopback TCP can stall when a worker sends and receives large batches at once.
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory. Set TEST_DATA_SET to select a different dataset."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Create a directory with small edge-case tables and the sample dataset's saved models."""
    output_dir = tmp_path_factory.mktemp("odd-tables")
    odd_tables.write(output_dir, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    return str(output_dir)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["broadcast", "joined"])
def either_way(request, spark):
    """Run with defaults, then with broadcasting disabled for tables that scale with the data."""
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_broadcast_conf if request.param == "joined" else {}):
        yield request.param


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only the session's Hadoop configuration resolves."""
    mount_name = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_name}.link./in", tmp_path.as_uri()
    )
    return f"viewfs://{mount_name}/in"
