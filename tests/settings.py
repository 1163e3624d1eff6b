"""Spark session configuration for tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kgrank.session import BROADCAST_LIMIT, MIN_HUB_DEGREE

# Lower the broadcast thresholds so tiny tables take the same code paths as large ones. As in a
# large graph, only a few hub terms are small enough to broadcast.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT.key: "1024",
    MIN_HUB_DEGREE.key: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for actions run in the context, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
