"""Steps that keep a task's share of a table small however large the table is."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import keys
from starmart.plans.education import stage_returns
from starmart.plans.estimates import approx_distinct_schools_per_lga
from starmart.plans.restatements import restated_lga_figures
from starmart.sources.landing import education_raw


@pytest.mark.parametrize("result", [lambda spark, folder: stage_returns(education_raw(spark, folder)), approx_distinct_schools_per_lga,
                                    restated_lga_figures])
def test_dealing_rows_out_changes_no_result(spark, small_dir, monkeypatch, result):
    whole = result(spark, small_dir).collect()
    monkeypatch.setattr(keys, "ROWS_IN_TASK", 50)
    assert sorted(map(repr, result(spark, small_dir).collect())) == sorted(map(repr, whole))


def test_tasks_hold_few_rows_when_repeats_are_removed(spark, small_dir, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_IN_TASK", 50)
    staged = stage_returns(education_raw(spark, small_dir))
    assert staged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 150
