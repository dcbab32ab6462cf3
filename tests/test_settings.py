from types import SimpleNamespace

import pytest

from orderloom import Settings
from orderloom.workspace import CHECKPOINT_SETTING, run_concurrently, get_shared_dir
from tests.samples import write_file


def test_yaml_overrides_only_specified_settings(tmp_path):
    lines = [
        "about: {name: nightly}",
        "storage: {gold_path: /reports}",
        "top_products: 3",
    ]
    path = write_file(tmp_path / "s.yaml", *lines)
    assert Settings.from_yaml(path, "/lake") == Settings(
        "/lake/bronze", "/lake/silver", "/reports", top_products=3
    )


def test_empty_yaml_uses_defaults(tmp_path):
    assert Settings.from_yaml(
        write_file(tmp_path / "s.yaml"), "/lake"
    ) == Settings.under("/lake")


def test_rejects_unknown_config_key(tmp_path):
    with pytest.raises(ValueError, match="silvr_path"):
        Settings.from_yaml(write_file(tmp_path / "s.yaml", "silvr_path: /x"), "/lake")


def test_rejects_duplicate_layer_paths():
    with pytest.raises(ValueError, match="must differ"):
        Settings("/lake", "/lake/", "/gold")


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert get_shared_dir(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_stub_session("yarn", {}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
