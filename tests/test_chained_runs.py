"""Test retries and restarts of multi-step pipeline runs."""

from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from presslake.plans import daily, steps
from presslake.plans.steps import Step, run_steps
from presslake.schemas import BRONZE
from presslake.sources.layers import BRONZE_LAYER, GOLD_LAYER
from presslake.sources.stores import FolderStore
from presslake.warehouse.replica import SERVED_TABLES
from tests.support import make_bronze_row, make_df, collect_sorted_rows, collect_values


@pytest.fixture(autouse=True)
def sleep(monkeypatch):
    mock_time = Mock()
    monkeypatch.setattr(steps, "time", mock_time)
    return mock_time.sleep


def test_retries_failed_step_after_five_minutes(spark, tmp_path, sleep):
    flaky_step = Step("flaky", Mock(side_effect=[OSError, (3, 2)]))
    assert collect_sorted_rows(run_steps(spark, [flaky_step], str(tmp_path))) == [
        (1, "flaky", 3, 2)
    ]
    sleep.assert_called_once_with(300)


def test_second_failure_aborts_run_and_restart_resumes_at_failed_step(spark, tmp_path):
    mock_jobs = [Mock(return_value=(1, 1)) for _ in range(3)]
    mock_jobs[1].side_effect = [OSError, OSError, (1, 1)]
    pipeline_steps = [Step(name, job) for name, job in zip("abc", mock_jobs)]
    with pytest.raises(OSError):
        run_steps(spark, pipeline_steps, str(tmp_path))
    assert [job.call_count for job in mock_jobs] == [1, 2, 0]
    assert collect_values(run_steps(spark, pipeline_steps, str(tmp_path)), "step") == [
        "a",
        "b",
        "c",
    ]
    assert [job.call_count for job in mock_jobs] == [1, 3, 1]


def test_failed_refresh_resumes_and_next_day_reruns_all_steps(
    spark, tmp_path, word_list
):
    stores = (
        FolderStore(spark, str(tmp_path / name)) for name in ("warehouse", "replica")
    )
    site = daily.Site.under(str(tmp_path), *stores)
    today = date(2025, 4, 3)
    for table in SERVED_TABLES:
        site.warehouse.write(spark.range(2), table)
    BRONZE_LAYER.append(make_df(spark, [make_bronze_row()] * 2, BRONZE), site.bronze)

    with pytest.raises(OSError):
        daily.refresh(spark, site, Mock(judge=Mock(side_effect=OSError)), today)
    BRONZE_LAYER.append(
        make_df(spark, [make_bronze_row(article_id="2")], BRONZE), site.bronze
    )
    for run_date, expected_rows_read in (
        (today, [2, 1, 8]),
        (today + timedelta(1), [3, 2, 8]),
    ):
        assert (
            collect_values(daily.refresh(spark, site, word_list, run_date), "rows_read")
            == expected_rows_read
        )
        gold_df = GOLD_LAYER.read(spark, site.gold)
        assert (
            collect_values(gold_df, "processing_date")
            == [run_date] * expected_rows_read[1]
        )
