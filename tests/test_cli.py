"""Test the command-line interface as documented in the README."""

import shlex

import pytest
from casetrail.session import SESSION_DEFAULTS, build_session

DAY = "year=2018/month=02/day=13"


def test_explicit_and_submitted_settings_override_defaults(spark, configure):
    timezone_key = "spark.sql.session.timeZone"
    skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    for key in SESSION_DEFAULTS:
        configure(key, spark.conf.get(key))
    session = build_session({"spark.sql.adaptive.enabled": "false"})
    assert session.conf.get("spark.sql.adaptive.enabled") == "false"
    assert session.conf.get(timezone_key) != SESSION_DEFAULTS[timezone_key]
    assert session.conf.get(skew_join_key) == SESSION_DEFAULTS[skew_join_key]
