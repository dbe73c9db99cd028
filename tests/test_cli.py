"""The command-line entry resolves functions, parses parameters and writes results."""

from __future__ import annotations

import os

import pytest

from moodline import cli
from moodline.plans import posts


def test_main_writes_result(spark, sf001, scratch):
    out = os.path.join(scratch, "late")
    cli.main(["plans.posts.late_posts", "--data-dir", sf001, "--param", "lateness_seconds=7200", "--out", out])
    assert spark.read.parquet(out).count() == posts.late_posts(spark, sf001, lateness_seconds=7200).count()
