from types import SimpleNamespace

import pytest

from thumbscale.session import new_output_path, settings, get_shared_dir
from thumbscale.sources.filesystem import Location


def test_output_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first_path = new_output_path(spark, "work")
            second_path = new_output_path(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(f"{tmp_path}/work-")


def test_temp_dir_is_removed_and_existing_dir_is_rejected(spark, tmp_path):
    with Location(spark, str(tmp_path / "new")).short_lived_folder():
        (tmp_path / "new" / "part").touch()
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).short_lived_folder():
        pass
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "k8s://https://example.invalid"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
