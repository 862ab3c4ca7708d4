"""Test that multi-table publishing is all-or-nothing, regardless of when the writer crashes."""

from pathlib import Path

import pytest

from fareline.sources.outputs import OutputFolder
from tests.interruptions import dying_after

OLD_VERSIONS = {"trips/month=1": "old", "trips/month=2": "old", "report": "old"}
NEW_VERSIONS = {
    "trips/month=1": "new",
    "trips/month=2": None,
    "trips/month=3": "new",
    "report": "new",
}

# Three moves back up the old directories, three publish the new ones, and one commits the swap.
MOVE_COUNT = 7


def publish(output, versions):
    with output.draft() as staging:
        for name, version in versions.items():
            table_dir = Path(staging.path_for(name))
            if version:
                table_dir.mkdir(parents=True)
                (table_dir / "version").write_text(version)


def read_versions(output):
    files = {name: Path(output.path, name, "version") for name in NEW_VERSIONS}
    return {name: file.read_text() for name, file in files.items() if file.exists()}


@pytest.fixture
def output(spark, output_dir):
    folder = OutputFolder(spark, output_dir)
    publish(folder, OLD_VERSIONS)
    return folder


@pytest.mark.parametrize("moves", range(MOVE_COUNT))
def test_next_writer_rolls_back_incomplete_swap(output, moves):
    with dying_after(moves):
        publish(output, NEW_VERSIONS)
    publish(output, {"report": "newer"})
    assert read_versions(output) == OLD_VERSIONS | {"report": "newer"}


@pytest.mark.parametrize("moves", range(MOVE_COUNT))
def test_interrupted_recovery_can_be_retried(output, moves):
    with dying_after(MOVE_COUNT - 1):
        publish(output, NEW_VERSIONS)
    with dying_after(moves):
        output.recover("trips")
    output.recover("trips")
    assert read_versions(output) == OLD_VERSIONS


def test_committed_swap_is_not_rolled_back(output):
    publish(output, NEW_VERSIONS)
    output.recover("trips", "report")
    assert read_versions(output) == {
        name: version for name, version in NEW_VERSIONS.items() if version
    }


def test_publish_does_not_roll_back_unrelated_tables(output):
    with dying_after(2):
        publish(output, NEW_VERSIONS)
    publish(output, {"trips_by_zone": "new"})
    assert read_versions(output) == OLD_VERSIONS | {"trips/month=1": "new"}
