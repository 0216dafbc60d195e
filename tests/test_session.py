"""Tests for the default Spark session settings."""

from erario.session import DEFAULT_SETTINGS, with_defaults


def test_defaults_do_not_override_explicit_settings(spark):
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = spark.newSession()
    for name, value in overrides.items():
        session.conf.set(name, value)
    with_defaults(session)
    assert {
        name: session.conf.get(name) for name in DEFAULT_SETTINGS
    } == DEFAULT_SETTINGS | overrides
