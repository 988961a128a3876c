"""Tests that job query plans prune columns, push down filters and avoid unnecessary shuffles."""

import re

import pytest

from tapeloom.plans.catalog import jobs
from tapeloom.sources.archive import SnapshotArchive
from tapeloom.sources.dataset import read_table
from tapeloom.sources.json_snapshots import decode_json
from tests.support import get_physical_plan


def get_scan_details(df, capsys, field_name):
    df.explain("formatted")
    return re.findall(rf"{field_name}: (.*)", capsys.readouterr().out)


def test_quotes_by_day_shuffles_only_before_decoding(spark, sample_dir):
    plan = get_physical_plan(
        SnapshotArchive(
            read_table(spark, sample_dir, "snapshot_files"), decode_json
        ).quotes_by_day()
    )
    after_decoding, before_decoding = plan.split("from_json")
    assert (after_decoding.count("Exchange"), before_decoding.count("Exchange")) == (
        0,
        1,
    )
