"""Tests for the data lake batch jobs: transformation rules, reports and rerun behavior."""

import json
import os
from datetime import date, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import rand, to_date

from presslake.functions.text import empty_to_null
from presslake.refine import compaction
from presslake.refine.archive import UrlArchive
from presslake.refine.gold import EnrichReport, rescore_category, run_enricher
from presslake.refine.history import build_revision_history, find_sentiment_changes
from presslake.refine.merged_silver import MergedSilver, read_silver
from presslake.refine.recovery import recover_published
from presslake.refine.silver import CleanReport, clean, run_cleaner
from presslake.schemas import BRONZE, GOLD, SILVER
from presslake.sources import files
from presslake.sources.layers import BRONZE_LAYER, GOLD_LAYER
from presslake.sources.tables import read_table
from tests.support import (
    article,
    assert_same_rows,
    get_bytes_read,
    make_bronze_row,
    make_df,
    collect_sorted_rows,
    collect_values,
)

TODAY = date(2025, 4, 3)


@pytest.fixture
def bronze(spark, awkward):
    return read_table(spark, awkward, "bronze_articles")


def test_cleaner_deduplicates_before_validating(spark, tmp_path):
    later = "2025-03-11T09:00:00"
    rows = [
        make_bronze_row(article_id="rewritten"),
        make_bronze_row(
            article_id="rewritten", title="  A newer title ", ingested_at=later
        ),
        make_bronze_row(article_id="withdrawn"),
        make_bronze_row(article_id="withdrawn", title="[Removed]", ingested_at=later),
        make_bronze_row(
            article_id="padded",
            title="   short   ",
            description=None,
            source=" The WIRE ",
        ),
        make_bronze_row(article_id=None, description="two  spaces ", category=" "),
        make_bronze_row(article_id="no url", url=None),
    ]
    assert run_cleaner(
        make_df(spark, rows, BRONZE), str(tmp_path), TODAY
    ) == CleanReport(7, 3)
    silver = read_silver(spark, str(tmp_path))
    actual_df = silver.select("article_id", "title", "source", "category", "word_count")
    assert set(collect_sorted_rows(actual_df)) == {
        ("rewritten", "A newer title", "wire", "health", 2),
        ("padded", "short", "the wire", "health", -1),
        (None, "A title that is long enough", "wire", None, 4),
    }


def test_cleaner_scans_bronze_once_and_counts_all_rows(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    rows = [
        make_bronze_row(),
        make_bronze_row(article_id=None, category=""),
        make_bronze_row(article_id="2", url=None),
    ]
    BRONZE_LAYER.append(make_df(spark, [*rows, {}] * 500, BRONZE), bronze_path)
    # Add a synthetic truncated JSON line and a blank line. Only the first counts as a row.
    Path(bronze_path, "category=health", "broken.json").write_text(
        '{"article_id": "3", "tit\n\n'
    )
    bytes_before = get_bytes_read(spark)
    report = run_cleaner(
        BRONZE_LAYER.read(spark, bronze_path), str(tmp_path / "silver"), TODAY
    )
    assert report == CleanReport(2001, 2)
    assert (
        round(
            (get_bytes_read(spark) - bytes_before)
            / files.get_size_bytes(spark, bronze_path)
        )
        == 1
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_cleaner_counts_input_rows_when_output_is_empty(spark, tmp_path, n_rows):
    bronze_path = str(tmp_path / "bronze")
    BRONZE_LAYER.append(
        make_df(spark, [make_bronze_row(title=None)] * n_rows, BRONZE), bronze_path
    )
    report = run_cleaner(
        BRONZE_LAYER.read(spark, bronze_path), str(tmp_path / "silver"), TODAY
    )
    assert report == CleanReport(n_rows, 0)


def test_silver_is_independent_of_bronze_row_order(spark, bronze, tmp_path):
    run_cleaner(
        bronze.repartition(5).sortWithinPartitions(rand(1)), str(tmp_path), TODAY
    )
    assert_same_rows(read_silver(spark, str(tmp_path)), clean(bronze, TODAY))


def test_incremental_merges_match_full_rebuild_at_each_cutoff(spark, bronze, tmp_path):
    silver = MergedSilver(spark, str(tmp_path))
    for day in (1, 11, 12, 16, 31):
        loaded_df = bronze.filter(to_date("load_timestamp") < date(2025, 3, day))
        silver.merge(loaded_df, TODAY)
        assert_same_rows(silver.read(), clean(loaded_df, TODAY))
    silver.merge(bronze, TODAY)
    assert set(collect_values(silver.last_merge(), "merge_action")) == {"keep"}
    assert_same_rows(read_silver(spark, str(tmp_path)), clean(bronze, TODAY))


def test_late_stale_record_does_not_restore_deleted_article(spark, tmp_path):
    silver = MergedSilver(spark, str(tmp_path))
    actions = []
    versions = [
        dict(ingested_at="1"),
        dict(ingested_at="3", url=None),
        dict(ingested_at="2"),
    ]
    for day, fields in enumerate(versions, start=1):
        row = make_bronze_row(load_timestamp=datetime(2025, 3, day), **fields)
        silver.merge(make_df(spark, [row], BRONZE), TODAY)
        actions.append(collect_values(silver.last_merge(), "merge_action"))
    assert actions == [["insert"], ["delete"], []]


def test_merge_reads_each_file_once_regardless_of_timestamps(spark, tmp_path):
    bronze_path = tmp_path / "bronze lake"
    silver = MergedSilver(spark, str(tmp_path / "silver"))
    rows = [
        make_bronze_row(article_id="first"),
        make_bronze_row(article_id="of the same load time", category="a b%{c}*é"),
        make_bronze_row(
            article_id="loaded long ago",
            load_timestamp=datetime(2020, 3, 1),
            category=None,
        ),
    ]
    for row in rows:
        BRONZE_LAYER.append(make_df(spark, [row], BRONZE), str(bronze_path))
        for file in bronze_path.rglob("*.json"):
            os.utime(file, (1, 1))
        silver.merge_from_layer(str(bronze_path), TODAY)
        # Overwrite processed files with a sentinel row so that rereading one fails the test.
        for file in bronze_path.rglob("*.json"):
            file.write_text(
                json.dumps(
                    make_bronze_row(article_id="read again", load_timestamp=None)
                )
            )
    silver.merge_from_layer(str(bronze_path), TODAY)
    assert_same_rows(silver.read(), clean(make_df(spark, rows, BRONZE), TODAY))


def test_merge_reprocesses_files_after_failure_before_commit(
    spark, tmp_path, monkeypatch
):
    bronze_path = str(tmp_path / "bronze")
    silver = MergedSilver(spark, str(tmp_path / "silver"))
    BRONZE_LAYER.append(make_df(spark, [make_bronze_row()], BRONZE), bronze_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", MagicMock(side_effect=OSError))
        silver.merge_from_layer(bronze_path, TODAY)
    silver.merge_from_layer(bronze_path, TODAY)
    assert collect_values(silver.last_merge(), "merge_action") == ["insert"]


def test_sentiment_changes_include_only_revisions_that_change_label(spark, word_list):
    descriptions = ["good news", "good growth", "bad losses", "bad losses", "good news"]
    rows = [
        make_bronze_row(description=text, load_timestamp=datetime(2025, 3, day))
        for day, text in enumerate(descriptions, start=1)
    ]
    revisions = build_revision_history(
        make_df(spark, [*rows, make_bronze_row(url="never rewritten")], BRONZE)
    )
    assert collect_sorted_rows(
        find_sentiment_changes(revisions, word_list).drop("url")
    ) == [
        (3, datetime(2025, 3, 3), "POSITIVE", "NEGATIVE"),
        (4, datetime(2025, 3, 5), "NEGATIVE", "POSITIVE"),
    ]


def test_recovers_alternate_timestamp_formats_as_utc(spark):
    first_load = ("first_load", make_bronze_row()["load_timestamp"])
    expected = {
        "2025-03-09T02:30:00.999Z": ("other_format", datetime(2025, 3, 9, 2, 30)),
        " 2025-03-09 02:30:00\n": ("other_format", datetime(2025, 3, 9, 2, 30)),
        "2025-03-09T23:00:00-03:30": ("other_format", datetime(2025, 3, 10, 2, 30)),
        "2025-03-09": ("date_only", datetime(2025, 3, 9)),
        "2025-02-30": first_load,
        "yesterday": first_load,
        None: first_load,
    }
    rows = [
        make_bronze_row(),
        *(make_bronze_row(article_id=text, published_at=text) for text in expected),
    ]
    recovered_df = recover_published(make_df(spark, rows, BRONZE)).drop(
        "article_id", "source"
    )
    assert {
        text: (method, ts) for text, method, ts in collect_sorted_rows(recovered_df)
    } == expected


def test_enricher_reports_label_counts(spark, word_list, tmp_path):
    rows = [
        article(description=text)
        for text in ("good news", "bad news", "bad losses", None)
    ]
    report = run_enricher(make_df(spark, rows, SILVER), str(tmp_path), word_list)
    assert report == EnrichReport(4, 4, {"POSITIVE": 1, "NEGATIVE": 2, "NEUTRAL": 1})


def test_rescoring_does_not_rewrite_other_partitions(spark, word_list, tmp_path):
    rows = [
        article(category=name, description="bad news")
        for name in ("health", "science", None)
    ]
    GOLD_LAYER.overwrite(make_df(spark, rows, GOLD), str(tmp_path))

    def get_other_partition_mtimes() -> dict[Path, int]:
        other_files = (
            file
            for file in tmp_path.glob("*/*")
            if file.parent.name != "category=health"
        )
        return {file: file.stat().st_mtime_ns for file in other_files}

    mtimes_before = get_other_partition_mtimes()
    assert rescore_category(spark, str(tmp_path), "health", word_list) == 1
    assert rescore_category(spark, str(tmp_path), "unknown", word_list) == 0
    assert get_other_partition_mtimes() == mtimes_before
    labels = GOLD_LAYER.read(spark, str(tmp_path)).select("category", "sentiment_label")
    assert dict(collect_sorted_rows(labels)) == {
        "health": "NEGATIVE",
        "science": "POSITIVE",
        None: "POSITIVE",
    }


def test_archive_retains_prediction_until_description_changes(
    spark, word_list, tmp_path
):
    archive = UrlArchive(spark, str(tmp_path))
    archive.load(
        make_df(spark, [article(url=url) for url in ("retitled", "reworded")], GOLD)
    )
    incoming_rows = [
        make_bronze_row(url="new"),
        make_bronze_row(url="retitled", title="Another title altogether"),
        make_bronze_row(url="reworded", description="bad losses"),
    ]

    def get_scoring_state() -> list[tuple]:
        return collect_sorted_rows(
            archive.read().select("url", "needs_scoring", "sentiment_score")
        )

    expected_before_scoring = [
        ("new", True, None),
        ("retitled", False, 0.75),
        ("reworded", True, None),
    ]
    for expected_actions in (["insert", "update", "update"], ["keep"] * 3):
        archive.merge(make_df(spark, incoming_rows, BRONZE))
        assert (
            collect_values(archive.read().orderBy("url"), "merge_action")
            == expected_actions
        )
        assert get_scoring_state() == expected_before_scoring
    archive.score_pending(word_list)
    assert get_scoring_state() == [
        ("new", False, 1.0),
        ("retitled", False, 0.75),
        ("reworded", False, 1.0),
    ]


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, bronze, tmp_path
):
    bronze_path = str(tmp_path / "bronze")
    target_path = tmp_path / "compacted"
    input_df = bronze.filter(to_date("load_timestamp") == date(2025, 3, 12))
    BRONZE_LAYER.append(input_df.repartition(4), bronze_path)
    files_per_partition = []
    for file_bytes in (500, 2**30):
        report = compaction.compact(spark, bronze_path, str(target_path), file_bytes)
        compacted_df = compaction.read_compacted(spark, str(target_path)).drop(
            "load_date"
        )
        assert_same_rows(
            compacted_df, input_df.withColumn("category", empty_to_null("category"))
        )
        files_per_partition.append(
            len(list(target_path.rglob("*.parquet"))) / report.folders
        )
    assert files_per_partition[0] > files_per_partition[1] == 1


@pytest.mark.parametrize("file_bytes, n_files", [(2**30, 20), (30_000, 40)])
def test_compaction_writes_one_large_file_per_task(
    spark, tmp_path, monkeypatch, file_bytes, n_files
):
    bronze_path = str(tmp_path / "bronze")
    target_path = tmp_path / "compacted"
    rows = [
        make_bronze_row(
            article_id=str(n),
            description="x" * 1000,
            load_timestamp=datetime(2025, 3, day),
        )
        for day in range(1, 21)
        for n in range(40)
    ]
    BRONZE_LAYER.append(make_df(spark, rows, BRONZE), bronze_path)
    monkeypatch.setattr(compaction, "TASK_BYTES", 20_000, raising=False)
    assert compaction.compact(
        spark, bronze_path, str(target_path), file_bytes
    ).rows == len(rows)
    task_ids = [file.name.split("-")[1] for file in target_path.rglob("*.parquet")]
    assert len(set(task_ids)) == len(task_ids) == n_files


def test_compacted_output_is_unreadable_after_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    bronze_path = str(tmp_path / "bronze")
    target_path = str(tmp_path / "compacted")
    BRONZE_LAYER.append(make_df(spark, [make_bronze_row()] * 2, BRONZE), bronze_path)
    monkeypatch.setattr(compaction, "_deal_into_files", lambda df, *_: df.limit(1))
    with pytest.raises(compaction.CompactionError, match="row counts differ"):
        compaction.compact(spark, bronze_path, target_path)
    with pytest.raises(compaction.CompactionError, match="no verified copy"):
        compaction.read_compacted(spark, target_path)


@pytest.mark.parametrize("target", ["bronze", "bronze/inside", "."])
def test_compaction_never_overwrites_bronze(spark, tmp_path, target):
    with pytest.raises(ValueError, match="must lie apart"):
        compaction.compact(spark, str(tmp_path / "bronze"), str(tmp_path / target))
