"""Tests for the scope and lifetime of the config that jobs set on a caller's SparkSession."""

from contextlib import ExitStack

import pytest

from gazette.plans.catalog import published_resources
from gazette.session import FORCE_SKEW_JOIN_CONF, scoped_settings, enable_skew_join
from gazette.workspace import temporary_staging


@pytest.fixture
def foreign(spark):
    return spark.newSession()


def test_staging_scope_restores_session_conf_on_failure(foreign, sample_dir):
    original_conf = foreign.conf.getAll
    with pytest.raises(OSError, match="made-up"), temporary_staging(foreign):
        assert published_resources(foreign, sample_dir).count()
        assert foreign.conf.get(FORCE_SKEW_JOIN_CONF) == "true"
        raise OSError("a made-up failure")
    assert foreign.conf.getAll == original_conf


def test_conf_persists_until_last_overlapping_scope_exits(foreign):
    with ExitStack() as second_scope:
        with scoped_settings(foreign):
            enable_skew_join(foreign)
            second_scope.enter_context(scoped_settings(foreign))
        assert foreign.conf.get(FORCE_SKEW_JOIN_CONF, None) == "true"
    assert foreign.conf.get(FORCE_SKEW_JOIN_CONF, None) is None


@pytest.mark.parametrize("choice", ["true", "false"])
def test_preserves_caller_conf_set_before_scope(foreign, choice):
    foreign.conf.set(FORCE_SKEW_JOIN_CONF, choice)
    with scoped_settings(foreign):
        enable_skew_join(foreign)
        assert foreign.conf.get(FORCE_SKEW_JOIN_CONF, None) == choice
    assert foreign.conf.get(FORCE_SKEW_JOIN_CONF, None) == choice


def test_preserves_caller_conf_changed_inside_scope(foreign):
    with scoped_settings(foreign):
        enable_skew_join(foreign)
        foreign.conf.set(FORCE_SKEW_JOIN_CONF, "false")
    assert foreign.conf.get(FORCE_SKEW_JOIN_CONF, None) == "false"
