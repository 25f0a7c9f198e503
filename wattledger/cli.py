"""Run a job on a workspace, or a query on a snapshot folder."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.functions.quantities import cast_decimals_to_double
from wattledger.india import India
from wattledger.jobs import audit, backfill, daily, publish, reports, warehouse, weather
from wattledger.operators.dashboard import build_dashboard_cards
from wattledger.operators.dimensions import STATE_ATTRIBUTES
from wattledger.plans.catalog import get_named_queries
from wattledger.session import build_session
from wattledger.sources import csv_files, landing
from wattledger.sources.snapshot import Snapshot
from wattledger.sources.tables import PARTITION_GRAINS
from wattledger.sources.workspace import Workspace
from wattledger.streaming import loads, monitors, spikes

INBOX_SCHEMAS = {
    "corrections": schemas.STAGED_ROWS,
    "weather": schemas.WEATHER_RESPONSES,
    "national-totals": schemas.STAGED_ROWS,
    "runs": schemas.LOAD_RUNS,
    "spikes": schemas.FACT_STATE_DAILY,
}


class Commands:
    """One method per command. One that returns a number sets the exit code."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.workspace = Workspace(spark, options.workspace, grain=options.grain)
        self.config = (
            Snapshot(spark, options.config) if options.config else India(spark)
        )
        self.feed = None if options.feed_folders else schemas.DEFAULT_FEED

    def stage_history(self) -> None:
        """Clean a history export into staging."""
        backfill.stage_history(self.workspace, self._export(), self.config.rules)

    def backfill(self) -> int:
        """Clean a history export and load it into a new warehouse."""
        rules = self.config.rules
        roster = self.config.roster
        return _get_exit_code(
            backfill.backfill_warehouse(self.workspace, self._export(), rules, roster)
        )

    def missing_reports(self) -> None:
        """List the report files that a range of dates still lacks."""
        feeds = daily.get_run_log_table(self.workspace).read()
        dates = self.options.dates
        if self.feed:
            feeds = self.spark.createDataFrame([(self.feed,)], "feed string")
        self._show(
            reports.list_missing_reports(self.workspace, self._files(), feeds, *dates)
        )

    def stage_reports(self) -> None:
        """Parse a landing folder, or one file in it, into staging."""
        folder = self.options.landing
        file = self.options.file
        if file:
            reports.stage_file(
                self.workspace, folder, file, self.config.rules, self.feed
            )
        else:
            reports.stage_archive(self.workspace, folder, self.config.rules, self.feed)

    def load(self) -> int:
        """Load the staged rows, or those of another CSV, into the warehouse."""
        roster = self.config.roster
        since = self.options.since
        if self.options.csv:
            staged = csv_files.read_staged_csv(self.spark, self.options.csv)
        else:
            staged = self.workspace.state_staging.read_since(since)
        return _get_exit_code(
            warehouse.load_staged(self.workspace, staged, roster, since)
        )

    def load_archive(self) -> int:
        """Parse a folder of reports of any date, and load them through staging."""
        inputs = self._files(), self.config.rules, self.config.roster
        load, _ = reports.load_archive(self.workspace, *inputs)
        return _get_exit_code(load)

    def load_weather(self) -> int:
        """Load the weather answers in a folder that has one folder per city."""
        responses = landing.read_weather_folder(self.spark, self.options.landing)
        cities = self.config.cities
        since = self.options.since
        return _get_exit_code(
            weather.load_weather(self.workspace, responses, cities, since)
        )

    def daily(self) -> int:
        """Load each feed's report of one date; exit with 1 on a fault, but not on an outage."""
        inputs = self._files(), self.config.rules, self.config.roster
        return self._exit_code(
            daily.run_daily_update(self.workspace, *inputs, self.options.date)
        )

    def catch_up(self) -> int:
        """Make the daily run for every unfinished date of a range."""
        inputs = self._files(), self.config.rules, self.config.roster
        return self._exit_code(
            daily.catch_up(self.workspace, *inputs, *self.options.dates)
        )

    def publish(self) -> None:
        """Store the standard analyses, the two views, the dashboard's measures and its cube."""
        publish.refresh_dashboard(self.workspace)
        publish.publish_slicer_cube(self.workspace)
        self._show(publish.publish_analyses(self.workspace))

    def findings(self) -> None:
        """Store and show each grid's six headline findings."""
        self._show(publish.publish_findings(self.workspace).orderBy("grid_code"))

    def audit(self) -> None:
        """Check the warehouse and its staging, list missing weather, and feed the map."""
        inputs = (
            self.workspace.state_staging.read(),
            self.config.cities,
            self.config.rules,
        )
        self._show(
            audit.audit_warehouse(self.workspace, *inputs).orderBy("audit", "item")
        )

    def cards(self) -> None:
        """Show the six dashboard measures for a range of dates and any choice of states."""
        options, chosen = self.options, F.lit(True)
        for column, values in {
            "state_name": options.state,
            "region_code": options.region,
        }.items():
            if values:
                chosen &= F.col(column).isin(values)
        if options.territories is not None:
            chosen &= F.col("is_ut") == options.territories
        by = list(dict.fromkeys(["grid_code", *options.by]))
        tables = self.workspace.facts.read(), self.workspace.states.read()
        self._show(
            cast_decimals_to_double(
                build_dashboard_cards(*tables, *options.dates, chosen, by)
            ).orderBy(by)
        )

    def stream(self) -> None:
        """Run a stream over what lands in an inbox: raw reports, or Parquet for the others."""
        name = self.options.name
        inbox = self.options.inbox
        workspace = self.workspace
        every = self.options.every
        if name in INBOX_SCHEMAS:
            rows = landing.read_inbox(self.spark, inbox, INBOX_SCHEMAS[name])
        match name:
            case "reports":
                rules = self.config.rules
                roster = self.config.roster
                stream = loads.watch_reports(
                    workspace, inbox, rules, roster, self.feed, every
                )
            case "corrections":
                stream = loads.apply_corrections(workspace, rows, every)
            case "weather":
                stream = loads.load_weather_responses(
                    workspace, rows, self.config.cities, every
                )
            case "national-totals":
                stream = monitors.track_national_totals(
                    workspace, rows, self.config.roster, every
                )
            case "runs":
                stream = monitors.watch_runs(workspace, rows, every)
            case "spikes":
                stream = spikes.track_spikes(workspace, rows, every)
        stream.awaitTermination()

    def sql(self) -> None:
        """Run a SQL statement on the warehouse tables, the two views and published results."""
        self._show(publish.run_sql(self.workspace, self.options.statement))

    def query(self) -> None:
        """Run a named query on the workspace and its configuration, or on a snapshot folder."""
        name = self.options.name
        folder = self.options.snapshot or self.workspace.as_snapshot(self.config)
        result = get_named_queries()[name](self.spark, folder)
        if self.options.publish:
            result = self.workspace.publish(name, result)
        order = publish.get_display_order(name)
        self._show(result.orderBy(*order) if order else result)

    def _export(self) -> csv_files.HistoryExport:
        options = self.options
        return csv_files.HistoryExport(
            options.export, options.multiline, options.date_format
        )

    def _files(self) -> DataFrame:
        return landing.read_report_folder(
            self.spark, self.options.landing, feed=self.feed
        )

    def _show(self, result: DataFrame) -> None:
        result.show(self.options.rows, truncate=False)

    def _exit_code(self, runs: DataFrame) -> int:
        self._show(runs.orderBy(F.desc("exit_code"), "feed", "target_date"))
        return runs.agg(F.max("exit_code")).first()[0] or 0


def _get_exit_code(load: warehouse.Load) -> int:
    print(f"{load.rows} rows upserted; {load.refusals} names or cities refused")
    return int(load.refusals > 0)


def build_parser() -> argparse.ArgumentParser:
    """The command line's grammar."""
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    parser.add_argument(
        "--workspace", default="workspace", help="where the jobs keep their tables"
    )
    parser.add_argument(
        "--config", help="a folder with the configuration tables; default: India's"
    )
    parser.add_argument(
        "--grain",
        choices=PARTITION_GRAINS,
        default="month",
        help="the partitions' period",
    )
    parser.add_argument(
        "--feed-folders",
        action="store_true",
        help="a landing folder has one folder per feed",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        added.set_defaults(run=method)
        for name in positional:
            added.add_argument(name)
        return added

    for method in (Commands.stage_history, Commands.backfill):
        history = command(method, "export")
        history.add_argument(
            "--multiline", action="store_true", help="cells may hold line breaks"
        )
        history.add_argument("--date-format", help="a pattern such as dd/MM/yyyy")
    command(Commands.stage_reports, "landing").add_argument(
        "--file", help="its path in the folder"
    )
    load = command(Commands.load)
    load.add_argument(
        "--csv", help="tidy rows to load instead of the workspace's staging"
    )
    for loader in (load, command(Commands.load_weather, "landing")):
        loader.add_argument(
            "--since", type=date.fromisoformat, help="the first date to load"
        )
    command(Commands.daily, "landing").add_argument(
        "--date", type=date.fromisoformat, help="default: yesterday"
    )
    cards = command(Commands.cards)
    cards.add_argument(
        "--state", action="append", help="a state to include; may be repeated"
    )
    cards.add_argument(
        "--region", action="append", help="a region to include; may be repeated"
    )
    cards.add_argument(
        "--territories", action=argparse.BooleanOptionalAction, help="only, or none"
    )
    cards.add_argument("--by", action="append", default=[], choices=STATE_ATTRIBUTES)
    over_landing = (Commands.catch_up, Commands.missing_reports)
    for ranged in (cards, *(command(method, "landing") for method in over_landing)):
        ranged.add_argument(
            "dates",
            nargs=2,
            type=date.fromisoformat,
            help="the first and the last date",
        )
    command(Commands.load_archive, "landing")
    for method in (Commands.publish, Commands.findings, Commands.audit):
        command(method)
    command(Commands.sql, "statement")
    stream = command(Commands.stream)
    stream.add_argument("name", choices=["reports", *INBOX_SCHEMAS])
    stream.add_argument("inbox")
    stream.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    query = command(Commands.query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--snapshot", help="a folder of Parquet tables; default: the workspace"
    )
    query.add_argument(
        "--publish", action="store_true", help="store the whole result as well"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.run(Commands(build_session(), options)) or 0
