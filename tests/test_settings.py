import json

import pytest

from quoteloom.session import session_settings
from quoteloom.settings import AlertSettings, BurstSettings, DigestSettings


def test_load_uses_defaults_for_missing_keys_and_ignores_unknown_keys(tmp_path):
    path = tmp_path / "bursts.json"
    path.write_text(json.dumps({"min_ticks": 3, "comment": "for thin markets"}))
    assert BurstSettings.load(path) == BurstSettings(300, 60, 0.5, 3, 300_000)
    assert DigestSettings.load().top_n == 10


@pytest.mark.parametrize(
    "wrong", [{"min_ticks": 0}, {"cooldown_ms": -1}, {"slide_size_s": 301}]
)
def test_invalid_values_are_rejected(wrong):
    with pytest.raises(ValueError, match="must be at least"):
        BurstSettings(**wrong)


def test_env_var_overrides_default_alert_cooldown(monkeypatch):
    monkeypatch.delenv("ALERT_COOLDOWN_MS", raising=False)
    assert AlertSettings().cooldown_ms == 300_000
    monkeypatch.setenv("ALERT_COOLDOWN_MS", "1500")
    assert AlertSettings().cooldown_ms == 1500


def test_session_settings_are_restored_after_an_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.quoteloom.example": "on"}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.quoteloom.example", None) is None
