"""Helpers for overriding Spark session configuration in tests."""

from contextlib import contextmanager

from tracemill.session import BROADCAST_ROWS, MIN_HOT_ROWS

FORCE_SKEW_SPLIT_CONF = {BROADCAST_ROWS.name: "0", MIN_HOT_ROWS.name: "3"}
SKEW_THRESHOLD_100_CONF = {**FORCE_SKEW_SPLIT_CONF, MIN_HOT_ROWS.name: "100"}


def create_isolated_session(spark, settings: dict[str, str]):
    """Create a session with its own configuration, for tests that run concurrently."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
