"""The recommended settings are real Spark SQL settings that a session accepts at run time."""

from __future__ import annotations

from tablekit.session import SCALE_CONF


def test_scale_settings_are_known_and_modifiable(spark):
    for key, value in SCALE_CONF.items():
        assert spark.conf.isModifiable(key), key
        old = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            assert spark.conf.get(key) is not None
        finally:
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)
