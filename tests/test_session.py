"""Tests for SparkSession helpers."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from meterline.session import clone_session


def test_clone_session_skips_inherited_static_config_and_rejects_static_overrides(
    spark,
):
    base_session = SparkSession.builder.config(
        "spark.executor.memory", "3g"
    ).getOrCreate()
    cloned_session = clone_session(base_session, {"spark.sql.shuffle.partitions": 3})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert cloned_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY"):
        clone_session(base_session, {"spark.executor.memory": "5g"})
