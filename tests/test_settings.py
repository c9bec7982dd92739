import pytest

from tillbook.settings import ADAPTIVE_BROADCAST_SETTING, overridden


def test_override_restores_config_on_exception(spark, configure):
    configure({ADAPTIVE_BROADCAST_SETTING: "3m"})
    with pytest.raises(KeyError), overridden(spark, {ADAPTIVE_BROADCAST_SETTING: "1m"}):
        raise KeyError
    assert spark.conf.get(ADAPTIVE_BROADCAST_SETTING) == "3m"


def test_overlapping_overrides_can_exit_in_fifo_order(spark):
    first, second = (
        overridden(spark, {ADAPTIVE_BROADCAST_SETTING: value}) for value in ("1m", "2m")
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(ADAPTIVE_BROADCAST_SETTING) == "2m"
    assert spark.conf.get(ADAPTIVE_BROADCAST_SETTING, None) is None
