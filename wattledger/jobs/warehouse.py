"""Load cleaned rows into the star schema.

State names are validated before any write, and dimensions are written before facts. Every step is
an upsert, so an interrupted load can be completed by rerunning it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import run_concurrently, materialize, materialize_observing
from wattledger.operators import dimensions, quality, staging
from wattledger.operators.joins import lookup
from wattledger.sources.tables import UpsertBatch, KeyedTable
from wattledger.sources.workspace import Workspace


@dataclass(frozen=True)
class Load:
    """Result of a fact table upsert: load timestamp, row count and affected partitions.

    `refusals` counts the unmapped names or mismatched cities that caused feeds to be rejected.
    """

    table: KeyedTable
    loaded_at: datetime | None = None
    rows: int = 0
    periods: tuple[date, ...] = ()
    refusals: int = 0

    def written(self) -> DataFrame:
        """Read back the rows written by this load."""
        return self.table.read(self.periods).filter(
            F.col("loaded_at") == self.loaded_at
        )

    def table_with_actions(self) -> DataFrame:
        """Read the full table with this load's `action` per row: inserted, updated or kept."""
        upsert_action = F.when(F.col("revised"), "updated").otherwise("inserted")
        action = F.when(F.col("loaded_at") == self.loaded_at, upsert_action).otherwise(
            "kept"
        )
        return self.table.read().withColumn("action", action)


def upsert_with_loaded_at(
    table: KeyedTable, rows: DataFrame, version_cols: Sequence[str] = ()
) -> Load:
    """Upsert `rows` with `loaded_at` set to the current timestamp."""
    now = datetime.now(UTC)
    changes = table.upsert(rows.withColumn("loaded_at", F.lit(now)), version_cols)
    return Load(table, now, changes.count, changes.periods)


def create_star_schema(workspace: Workspace) -> None:
    """Create the four warehouse tables if they do not exist."""
    for table in workspace.star_schema().values():
        table.create()


def register_tables(workspace: Workspace) -> dict[str, DataFrame]:
    """Register the current contents of the four tables as temp views, and return them by name."""
    tables = {name: table.read() for name, table in workspace.star_schema().items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def upsert_state_dim(workspace: Workspace, roster: DataFrame) -> DataFrame:
    """Upsert the roster into the state dimension, and return all states with their `action`."""
    workspace.states.recover()
    states = materialize(dimensions.build_state_dim(workspace.states.read(), roster))
    workspace.states.upsert(states.filter(F.col("action") != "kept"))
    return states


def upsert_date_dim(workspace: Workspace, dated: DataFrame) -> None:
    """Extend the date dimension to cover the report dates in `dated`, keeping it contiguous."""
    workspace.dates.recover()
    existing = workspace.dates.read()
    all_dates = dated.select("report_date").union(existing.select("date_id"))
    date_dim = dimensions.build_date_dim(all_dates)
    workspace.dates.upsert(date_dim.join(existing, "date_id", "left_anti"))


def upsert_facts(
    workspace: Workspace, rows: DataFrame, version_cols: Sequence[str] = ()
) -> Load:
    """Upsert one row per date and state, looking up its state ID and grid code in the dimension."""
    state_keys = workspace.states.read().select("state_name", "state_id", "grid_code")
    return upsert_with_loaded_at(
        workspace.facts, rows.join(state_keys, "state_name"), version_cols
    )


def load_rows(
    workspace: Workspace,
    rows: DataFrame,
    roster: DataFrame,
    version_cols: Sequence[str] = (),
) -> Load:
    """Load `rows`, whose state names must all be in the roster. Empty input writes nothing."""
    (rows, metrics), state_changes = run_concurrently(
        workspace.spark,
        partial(materialize_observing, rows, count=F.count("*")),
        partial(_get_roster_changes, workspace, roster),
    )
    if not metrics["count"]:
        return Load(workspace.facts)
    run_concurrently(
        workspace.spark,
        partial(workspace.states.apply, state_changes),
        partial(upsert_date_dim, workspace, rows),
    )
    create_star_schema(workspace)
    return upsert_facts(workspace, rows, version_cols)


def _get_roster_changes(workspace: Workspace, roster: DataFrame) -> UpsertBatch:
    """Prepare the state dimension upsert for new or changed roster entries. It is usually empty."""
    workspace.states.recover()
    existing = workspace.states.read()
    changed = roster.join(existing, list(dimensions.STATE_ATTRIBUTES), "left_anti")
    if changed.isEmpty():
        return UpsertBatch(changed, count=0, periods=())
    states = dimensions.build_state_dim(existing, changed)
    return workspace.states.prepare(states.filter(F.col("action") != "kept"))


def load_staged(
    workspace: Workspace,
    staged: DataFrame,
    roster: DataFrame,
    since: date | None = None,
) -> Load:
    """Load the latest staged row for each date and state, starting from `since`.

    A feed with any name missing from the roster is rejected entirely, because that name may be a
    state whose data would be silently dropped. Rejected feeds are logged to `refused_names`. The
    summary logged to `loads` only covers facts from `since` on, so no earlier partition is scanned.
    """
    selected = staging.filter_since(staged, since)
    unmapped = staging.find_unmapped_states(selected, roster)
    unmapped, metrics = materialize_observing(unmapped, count=F.count("*"))
    if metrics["count"]:
        workspace.log("refused_names", unmapped)
        selected = lookup(selected, unmapped.select("feed").distinct(), "feed", "anti")
    result = load_rows(workspace, staging.newest_staged(selected), roster)
    if result.rows:
        facts = result.table.read_since(since)
        summary = quality.load_summary(
            "fact_state_daily", facts, workspace.states.read()
        )
        metadata = {
            "since": F.lit(since).cast("date"),
            "rows_upserted": F.lit(result.rows).cast("long"),
        }
        workspace.summarize("loads", summary.withColumns(metadata))
    return replace(result, refusals=metrics["count"])
