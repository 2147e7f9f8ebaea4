"""Tests for each CLI command, invoked as an operator would run it."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from presslake import cli
from presslake.cli import batch, reports, streams
from presslake.cli.catalogue import LIVE_TABLES, REPORTS, discover_queries
from presslake.insights.sql import REPRINTED_HEADLINES
from presslake.monitoring.sql import FEED_OUTAGES, OFFSET_GAPS, UNSTABLE_IDS
from presslake.plans.sql import TRENDS_FROM_FEED
from presslake.refine.merged_silver import read_silver
from presslake.refine.sql import GOLD_ARTICLES, SILVER_ARTICLES
from presslake.schemas import BRONZE, GOLD
from presslake.scoring.sql import LABEL_DISTRIBUTION
from presslake.session import RUNTIME_DEFAULTS
from presslake.sources.layers import BRONZE_LAYER, GOLD_LAYER
from presslake.sources.stores import FolderStore
from presslake.sources.tables import read_table, table_path
from presslake.streaming import sql as streaming_sql
from presslake.warehouse import sql as warehouse_sql
from presslake.warehouse.names import (
    DAILY_SENTIMENT,
    DAILY_TRENDS,
    RAW_GOLD,
    TEST_FAILURES,
)
from tests.support import (
    article,
    assert_matches_sql,
    assert_same_rows,
    make_bronze_row,
    make_df,
    settings,
    collect_values,
)

FULL_TOPIC_ARGS = (
    "--topic @topic_messages --checkpoint ~/offsets --start earliest --drain"
)
WORD_LIST_ARGS = "--word-list @sentiment_terms"


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Run a CLI command, expanding ``~`` to ``tmp_path`` and ``@name`` to an input table path."""

    def expand_arg(arg: str) -> str:
        return (
            table_path(awkward, arg[1:])
            if arg[0] == "@"
            else arg.replace("~", str(tmp_path))
        )

    with settings(spark, RUNTIME_DEFAULTS):
        yield lambda line: cli.main([expand_arg(arg) for arg in line.split()])


@pytest.fixture(scope="module")
def lake(spark, awkward, tmp_path_factory) -> Path:
    """Create ``bronze`` and ``gold`` from the edge-case tables, plus a one-row ``old`` gold layer."""
    lake_dir = tmp_path_factory.mktemp("lake")
    BRONZE_LAYER.append(
        read_table(spark, awkward, "bronze_articles"), f"{lake_dir}/bronze"
    )
    GOLD_LAYER.append(read_table(spark, awkward, "scored_articles"), f"{lake_dir}/gold")
    GOLD_LAYER.append(make_df(spark, [article()], GOLD), f"{lake_dir}/old")
    return lake_dir


@pytest.mark.parametrize(
    "command", [*batch.COMMANDS, *streams.COMMANDS, *reports.COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert "--" in capsys.readouterr().out


def test_jobs_run_in_sequence_from_feed_to_dashboard(spark, run, awkward, tmp_path):
    for line in (
        "publish --responses @feed_responses --topic ~/topic",
        "consume --topic ~/topic --checkpoint ~/offsets --start earliest --drain --bronze ~/bronze",
        "clean --bronze ~/bronze --silver ~/silver --run-date 2025-04-03",
        "enrich --silver ~/silver --gold ~/gold --word-list @sentiment_terms",
        "load --gold ~/gold --warehouse ~/warehouse",
        "build --warehouse ~/warehouse",
        "validate --warehouse ~/warehouse",
        "sync --warehouse ~/warehouse --replica ~/replica",
        "dashboard --replica ~/replica --output ~/panels",
        "explore --replica ~/replica --output ~/table",
    ):
        assert run(line) == 0, line
    trends = FolderStore(spark, f"{tmp_path}/replica").read(DAILY_TRENDS)
    assert_matches_sql(trends, awkward, TRENDS_FROM_FEED)
    kpis = spark.read.parquet(f"{tmp_path}/panels/kpis").first()
    assert kpis.total_articles == spark.read.parquet(f"{tmp_path}/table").count() > 0


def test_pipeline_rerun_produces_same_trends(spark, run, awkward, tmp_path):
    common_args = "--lake ~ --warehouse ~/warehouse --replica ~/replica --word-list @sentiment_terms"
    for _ in range(2):
        run(f"end-to-end --responses @feed_responses --topic ~/topic {common_args}")
    run(f"daily {common_args}")
    trends = FolderStore(spark, f"{tmp_path}/replica").read(DAILY_TRENDS)
    assert_matches_sql(trends, awkward, TRENDS_FROM_FEED)


def test_compacted_bronze_produces_same_silver(spark, run, awkward, lake, tmp_path):
    run(f"compact --bronze {lake}/bronze --target ~/compacted")
    run("clean --bronze ~/compacted --silver ~/silver --run-date 2025-04-03")
    assert_matches_sql(
        read_silver(spark, f"{tmp_path}/silver"), awkward, SILVER_ARTICLES
    )


def test_incremental_jobs_match_full_refresh(spark, run, awkward, lake, tmp_path):
    run(f"merge-silver --bronze {lake}/bronze --silver ~/silver --run-date 2025-04-03")
    run(
        "enrich --silver ~/silver --gold ~/gold --word-list @sentiment_terms --reuse ~/verdicts"
    )
    run("merge-trends --gold ~/gold --sums ~/trend-sums --warehouse ~/warehouse")
    run("merge-summary --gold ~/gold --sums ~/daily-sums --warehouse ~/warehouse")
    gold = GOLD_LAYER.read(spark, f"{tmp_path}/gold")
    warehouse = FolderStore(spark, f"{tmp_path}/warehouse")
    assert_matches_sql(gold, awkward, GOLD_ARTICLES)
    assert_matches_sql(
        warehouse.read(DAILY_TRENDS), awkward, warehouse_sql.trends(GOLD_ARTICLES)
    )
    assert (
        sum(collect_values(warehouse.read(DAILY_SENTIMENT), "article_count"))
        == gold.count()
    )


def test_reports_read_each_input_type_from_source_path(
    spark, run, awkward, lake, tmp_path
):
    assert REPORTS.keys() <= discover_queries().keys()
    for name, source, reference_sql in (
        ("feed_outages", "@feed_responses", FEED_OUTAGES),
        ("topic_offset_gaps", "@topic_messages", OFFSET_GAPS),
        ("unstable_article_ids", f"{lake}/bronze", UNSTABLE_IDS),
        ("gold_label_distribution", f"{lake}/gold", LABEL_DISTRIBUTION),
        ("reprinted_headlines", f"{lake}/gold", REPRINTED_HEADLINES),
    ):
        run(f"report --name {name} --source {source} --output ~/{name}")
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), awkward, reference_sql
        )


@pytest.mark.parametrize(
    "line",
    [
        "clean --bronze ~/lake/bronze --silver ~/lake",
        f"enrich --silver ~/layer --gold ~/layer/ {WORD_LIST_ARGS}",
        "sync --warehouse ~/store --replica ~/store",
    ],
)
def test_job_rejects_overlapping_input_and_output_paths(run, line):
    with pytest.raises(ValueError, match="must lie apart"):
        run(line)


def test_validate_exits_nonzero_and_stores_failures(spark, run, tmp_path):
    warehouse = FolderStore(spark, str(tmp_path))
    warehouse.write(make_df(spark, [article(sentiment_label="MIXED")], GOLD), RAW_GOLD)
    assert run("validate --warehouse ~") == 1
    assert collect_values(warehouse.read(TEST_FAILURES), "bad_value") == ["MIXED"]


@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_live_table_can_be_read_back(spark, run, awkward, lake, tmp_path, kind):
    options, reference_sql = {
        "trends": (WORD_LIST_ARGS, streaming_sql.LIVE_TRENDS),
        "rates": ("", streaming_sql.INGEST_RATES),
        "stays": ("", streaming_sql.HEADLINE_SESSIONS),
        "reprints": ("", streaming_sql.REPRINT_ALERTS),
        "counts": (f"--bronze {lake}/bronze", streaming_sql.SERVED_COUNTS),
    }[kind]
    run(f"stream-{kind} {FULL_TOPIC_ARGS} --output ~/table {options}")
    run(f"live --kind {kind} --table ~/table --output ~/result")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), awkward, reference_sql)


@pytest.mark.parametrize(
    "line",
    [
        f"consume {FULL_TOPIC_ARGS} --bronze ~/bronze --quarantine ~/output",
        f"stream-dedup {FULL_TOPIC_ARGS} --output ~/output --memory-days 0.5",
        f"stream-silver {FULL_TOPIC_ARGS} --silver ~/output",
        f"stream-outlets {FULL_TOPIC_ARGS} --gold LAKE/gold --output ~/output",
        f"score-new-texts --bronze LAKE/bronze --gold LAKE/old --verdicts ~/output {WORD_LIST_ARGS}",
        f"update-archive --bronze LAKE/bronze --gold LAKE/gold --archive ~/output {WORD_LIST_ARGS}",
        "revisions --bronze LAKE/bronze --warehouse ~/output",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_to_given_output_path(run, lake, tmp_path, line):
    assert run(line.replace("LAKE", str(lake))) == 0
    assert any(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("output/**/*.parquet")
    )


def test_trained_model_scores_stream(spark, run, lake, tmp_path):
    assert run(f"train --gold {lake}/gold --model ~/model") == 0
    run(f"stream-scores {FULL_TOPIC_ARGS} --output ~/scored --trained-model ~/model")
    labels = collect_values(spark.read.parquet(f"{tmp_path}/scored"), "sentiment_label")
    assert set(labels) == {"POSITIVE", "NEGATIVE", "NEUTRAL"}


def test_custom_model_runs_without_installation_on_executors(
    spark, run, tmp_path, monkeypatch
):
    model_source = (
        "def load():\n    return lambda texts: [('NEGATIVE', 1.0)] * len(texts)\n"
    )
    (tmp_path / "gloomy_model.py").write_text(model_source)
    monkeypatch.syspath_prepend(tmp_path)
    GOLD_LAYER.append(make_df(spark, [article()], GOLD), f"{tmp_path}/gold")
    run("rescore --gold ~/gold --category health --model-factory gloomy_model:load")
    assert (
        GOLD_LAYER.read(spark, f"{tmp_path}/gold").first().sentiment_label == "NEGATIVE"
    )


def test_sync_changes_updates_dashboard_replica(spark, run, tmp_path):
    warehouse = FolderStore(spark, f"{tmp_path}/warehouse")
    gold = make_df(spark, [article()], GOLD)
    for command in (f"sync --tables {RAW_GOLD}", "sync-changes"):
        warehouse.write(gold.withColumn("article_id", lit(command)), RAW_GOLD, "append")
        run(f"{command} --warehouse ~/warehouse --replica ~/replica")
    replica_df = FolderStore(spark, f"{tmp_path}/replica").read(RAW_GOLD)
    assert_same_rows(replica_df, warehouse.read(RAW_GOLD))


def test_article_cleaned_on_two_run_dates_is_counted_once(spark, run, tmp_path):
    BRONZE_LAYER.append(
        make_df(spark, [make_bronze_row()], BRONZE), f"{tmp_path}/bronze"
    )
    for run_date in ("2025-04-03", "2025-04-04"):
        run(f"clean --bronze ~/bronze --silver ~/silver --run-date {run_date}")
        run(f"enrich --silver ~/silver --gold ~/gold {WORD_LIST_ARGS}")
        run("merge-summary --gold ~/gold --sums ~/sums --warehouse ~/warehouse")
    summary = FolderStore(spark, f"{tmp_path}/warehouse").read(DAILY_SENTIMENT)
    assert collect_values(summary, "article_count") == [1]


def test_maintenance_commands_replay_expire_and_erase_outlet(
    spark, run, tmp_path, capsys
):
    for line in (
        f"consume {FULL_TOPIC_ARGS} --bronze ~/bronze --quarantine ~/waiting",
        "replay --corrections @message_corrections --bronze ~/bronze --quarantine ~/waiting",
        "expire --bronze ~/bronze --cut-off 2100-01-01",
        "clean --bronze ~/bronze --silver ~/silver",
    ):
        assert run(line) == 0, line
    rows = [article(), article(source="other"), article(source="third", category=None)]
    GOLD_LAYER.append(make_df(spark, rows, GOLD), f"{tmp_path}/gold")
    run("load --gold ~/gold --warehouse ~/warehouse")
    run("build --warehouse ~/warehouse")
    run("erase --lake ~ --warehouse ~/warehouse --replica ~/replica --outlet WIRE")
    run("backlog --warehouse ~/warehouse")
    run("explore --replica ~/replica --categories science,(none)")
    run("explore --replica ~/replica --labels=")
    assert re.findall(r"Showing (\d+ of \d+)", capsys.readouterr().out) == [
        "1 of 2",
        "0 of 2",
    ]


def test_query_runs_by_name(spark, run, awkward, tmp_path):
    run(f"query --name gold_label_distribution --tables {awkward} --output ~/result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), awkward, LABEL_DISTRIBUTION
    )
    with pytest.raises(SystemExit, match="agg_daily_trends"):
        run(f"query --name unknown --tables {awkward}")


def test_all_named_queries_are_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"| `{name}` |" not in docs] == []
