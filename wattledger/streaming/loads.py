"""Streaming warehouse loads for report files, staged corrections and weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.cluster import run_concurrently, materialize, repartition_small_scan
from wattledger.jobs.reports import FAILURE_LOG, MISMATCH_LOG
from wattledger.jobs.warehouse import load_rows, upsert_date_dim, upsert_facts
from wattledger.jobs.weather import upsert_weather, verify_cities
from wattledger.operators import names, report_names, reports, staging, weather
from wattledger.operators.ordering import dedup_keep_last
from wattledger.schemas import STAGING_KEY, TEXT, schema
from wattledger.sources import landing
from wattledger.sources.workspace import Workspace
from wattledger.streaming.runner import start_stream

_FILE_VERSION_COLUMNS = ("landed_at", "path")


def incremental_load(
    workspace: Workspace,
    files: DataFrame,
    rules: DataFrame,
    roster: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse, validate and load incoming report files. The latest arrival takes precedence.

    Files that fail or contain a state missing from the roster are logged and skipped entirely.
    The `report_batches` log records the number of rows written by each batch.
    """

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        _load_files(workspace, batch_df, rules, roster, run_id)

    return start_stream(workspace, "reports", files, process_batch, trigger_interval)


def watch_reports(
    workspace: Workspace,
    landing_dir: str,
    rules: DataFrame,
    roster: DataFrame,
    feed: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load raw files from `landing_dir` like `incremental_load`, including empty files.

    Spark's file source skips empty files, so each batch lists the directory to find new ones.
    Each is recorded against the batch that found it, and only that batch logs it, even on replay.
    """
    empty_files_table = workspace.table(
        "status/empty_files.parquet", schema(path=TEXT, run=TEXT), ["path"]
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        processed_files = empty_files_table.read().filter(F.col("run") != run_id)
        empty_files = landing.find_empty_reports(workspace.spark, landing_dir, feed)
        empty_files = materialize(empty_files.join(processed_files, "path", "anti"))
        empty_files_table.upsert(empty_files.withColumn("run", F.lit(run_id)))
        _load_files(workspace, batch_df.unionByName(empty_files), rules, roster, run_id)

    files = landing.watch_report_folder(workspace.spark, landing_dir, feed)
    return start_stream(workspace, "reports", files, process_batch, trigger_interval)


def _load_files(
    workspace: Workspace,
    files: DataFrame,
    rules: DataFrame,
    roster: DataFrame,
    run_id: str,
) -> None:
    parsed_df = materialize(
        reports.parse_files(
            report_names.filter_spreadsheets(repartition_small_scan(files, "path"))
        )
    )
    validation_df = materialize(reports.vet_files(parsed_df, rules, roster))
    state_rows = reports.state_rows(
        reports.accepted_rows(parsed_df, validation_df), rules
    )
    latest_df = dedup_keep_last(
        state_rows, STAGING_KEY, [*_FILE_VERSION_COLUMNS, "row_no"]
    )
    load_result, *_ = run_concurrently(
        workspace.spark,
        lambda: load_rows(workspace, latest_df, roster, _FILE_VERSION_COLUMNS),
        lambda: workspace.log(FAILURE_LOG, reports.failed_files(validation_df), run_id),
        lambda: workspace.log(
            MISMATCH_LOG, reports.reconcile_totals(parsed_df), run_id
        ),
    )
    summary = load_result.written().agg(F.count("*").alias("rows_loaded"))
    file_count = validation_df.agg(F.count("*")).scalar()
    workspace.summarize(
        "report_batches", summary.withColumn("files", file_count), run_id
    )


def apply_corrections(
    workspace: Workspace, staged_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert staged rows of any age, logging those with unknown states to `unknown_rows`."""

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        states = workspace.states.read()

        def upsert_matched_rows() -> None:
            matched_df = materialize(
                staging.newest_staged(batch_df).join(states, "state_name", "semi")
            )
            upsert_date_dim(workspace, matched_df)
            upsert_facts(workspace, matched_df, ["stage_no"])

        unmatched_df = names.find_unmatched_state_rows(batch_df, states).distinct()
        run_concurrently(
            workspace.spark,
            upsert_matched_rows,
            lambda: workspace.log("unknown_rows", unmatched_df, run_id),
        )

    return start_stream(
        workspace, "corrections", staged_df, process_batch, trigger_interval
    )


def load_weather_responses(
    workspace: Workspace,
    responses: DataFrame,
    cities: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert temperatures from incoming API responses. Later responses overwrite earlier ones."""

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        mismatches, validated_df = run_concurrently(
            workspace.spark,
            lambda: verify_cities(workspace, cities, run_id),
            lambda: materialize(
                weather.validate_responses(
                    repartition_small_scan(batch_df, "response_id"), cities
                )
            ),
        )
        temperatures = weather.get_latest_temperatures(validated_df, mismatches)
        run_concurrently(
            workspace.spark,
            lambda: upsert_weather(workspace, temperatures, ["response_id"]),
            lambda: workspace.log(
                FAILURE_LOG, weather.get_failed_responses(validated_df), run_id
            ),
        )

    return start_stream(
        workspace, "weather", responses, process_batch, trigger_interval
    )
