"""Query and report subcommands. Results are previewed, or written in full to a new directory."""

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from presslake.cli.catalogue import LIVE_TABLES, REPORTS, discover_queries
from presslake.dashboard import explorer
from presslake.dashboard.serving import build_dashboard_panels, read_mart
from presslake.sources.files import join_path
from presslake.sources.stores import Store
from presslake.warehouse import build as marts
from presslake.warehouse.names import FACT_ARTICLES

Choice = TypeVar("Choice")

NULL_CHOICE = "(none)"


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query on a directory of input tables. An unknown name lists the valid ones."""
    _write_or_show(_resolve_choice(discover_queries(), name)(spark, tables), output)


def report(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> None:
    """Run a report on a live deployment's feed responses, topic, bronze layer or gold layer."""
    reader, transform = _resolve_choice(REPORTS, name)
    _write_or_show(transform(reader(spark, source)), output)


def dashboard(
    spark: SparkSession,
    replica: Store,
    categories: str | None = None,
    labels: str | None = None,
    output: str | None = None,
) -> None:
    """Compute all dashboard panels from the marts in the replica."""
    for name, panel in build_dashboard_panels(
        replica, _parse_choices(categories), _parse_choices(labels)
    ).items():
        print(name)
        _write_or_show(panel, output and join_path(output, name))


def explore(
    spark: SparkSession,
    replica: Store,
    categories: str | None = None,
    labels: str | None = None,
    search: str | None = None,
    output: str | None = None,
) -> None:
    """List and count the replica's articles that match the category, label and title filters."""
    facts = read_mart(replica, FACT_ARTICLES)
    choices = (_parse_choices(categories), _parse_choices(labels))
    _write_or_show(explorer.explore(facts, *choices, search), output)
    shown, total = explorer.count_shown_and_total(
        facts, explorer.matches_filter(*choices, search)
    ).first()
    print(f"Showing {shown} of {total} articles")


def backlog(spark: SparkSession, warehouse: Store, output: str | None = None) -> None:
    """Count the rows in the staging view that are not yet in the marts."""
    _write_or_show(marts.backlog(warehouse), output)


def live(spark: SparkSession, kind: str, table: str, output: str | None = None) -> None:
    """Read a streaming job's output table. Kinds: trends, rates, stays, reprints, counts."""
    _write_or_show(_resolve_choice(LIVE_TABLES, kind)(spark, table).read(), output)


def _parse_choices(text: str | None) -> explorer.Choices:
    if text is None:
        return None
    return [
        None if choice == NULL_CHOICE else choice for choice in text.split(",") if text
    ]


def _resolve_choice(choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise SystemExit(f"{name!r} is not one of: {', '.join(sorted(choices))}")
    return choices[name]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


COMMANDS = (query, report, dashboard, explore, backlog, live)
