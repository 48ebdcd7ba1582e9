"""Tests for every plan with an exact result against its reference SQL. `test_estimates` covers the others."""

import pytest

from keepstep.plans import (
    columns,
    columns_sql,
    comparisons,
    comparisons_sql,
    copies,
    copies_sql,
    databases,
    databases_sql,
    extracts,
    extracts_sql,
    history,
    history_sql,
    integrity,
    integrity_sql,
    monitoring,
    monitoring_sql,
    schemas,
    schemas_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, started_ahead

SQL_STATEMENTS = {
    copies.copy_table: copies_sql.COPY_TABLE_SQL,
    copies.copy_full: copies_sql.COPY_FULL_SQL,
    copies.copy_batched: copies_sql.COPY_BATCHED_SQL,
    copies.copy_incremental: copies_sql.COPY_INCREMENTAL_SQL,
    copies.copy_incremental_with_deletes: copies_sql.COPY_INCREMENTAL_WITH_DELETES_SQL,
    copies.copy_excluding_columns: copies_sql.COPY_EXCLUDING_COLUMNS_SQL,
    copies.copy_by_timestamp: copies_sql.COPY_BY_TIMESTAMP_SQL,
    copies.copy_forced_reload: copies_sql.COPY_FORCED_RELOAD_SQL,
    copies.repair_replica: copies_sql.REPAIR_REPLICA_SQL,
    copies.backfill_added_column: copies_sql.BACKFILL_ADDED_COLUMN_SQL,
    copies.propagate_deletes: copies_sql.PROPAGATE_DELETES_SQL,
    copies.upsert: copies_sql.UPSERT_SQL,
    copies.upsert_insert_only: copies_sql.UPSERT_INSERT_ONLY_SQL,
    copies.upsert_partitioned: copies_sql.UPSERT_PARTITIONED_SQL,
    copies.copy_into_named_table: copies_sql.UPSERT_PARTITIONED_SQL,
    copies.sync_log: copies_sql.SYNC_LOG_SQL,
    copies.sync_reconcile_alert: copies_sql.SYNC_RECONCILE_ALERT_SQL,
    databases.sync_database: databases_sql.SYNC_DATABASE_SQL,
    databases.sync_database_retry: databases_sql.SYNC_DATABASE_RETRY_SQL,
    databases.sync_database_initial_load: databases_sql.SYNC_DATABASE_INITIAL_LOAD_SQL,
    databases.sync_database_schemas: databases_sql.SYNC_DATABASE_SCHEMAS_SQL,
    databases.table_counts: databases_sql.TABLE_COUNTS_SQL,
    databases.catalog_stored_tables: databases_sql.CATALOG_STORED_TABLES_SQL,
    databases.query_database: databases_sql.QUERY_DATABASE_SQL,
    databases.read_table: databases_sql.READ_TABLE_SQL,
    columns.conform_to_target: columns_sql.CONFORM_TO_TARGET_SQL,
    columns.conversion_rejects: columns_sql.CONVERSION_REJECTS_SQL,
    columns.stringify_columns: columns_sql.STRINGIFY_COLUMNS_SQL,
    extracts.changes_since: extracts_sql.CHANGES_SINCE_SQL,
    extracts.high_water_mark: extracts_sql.HIGH_WATER_MARK_SQL,
    extracts.lookback_coverage: extracts_sql.LOOKBACK_COVERAGE_SQL,
    extracts.batch_ranges: extracts_sql.BATCH_RANGES_SQL,
    extracts.batch_ranges_with_ties: extracts_sql.BATCH_RANGES_WITH_TIES_SQL,
    extracts.keyset_page: extracts_sql.KEYSET_PAGE_SQL,
    comparisons.sync_preview: comparisons_sql.SYNC_PREVIEW_SQL,
    comparisons.row_diff: comparisons_sql.ROW_DIFF_SQL,
    comparisons.column_reconcile: comparisons_sql.COLUMN_RECONCILE_SQL,
    comparisons.feed_gaps: comparisons_sql.FEED_GAPS_SQL,
    comparisons.range_reconcile: comparisons_sql.RANGE_RECONCILE_SQL,
    integrity.validate_keys: integrity_sql.VALIDATE_KEYS_SQL,
    integrity.validate_foreign_keys: integrity_sql.VALIDATE_FOREIGN_KEYS_SQL,
    integrity.foreign_key_orphans: integrity_sql.FOREIGN_KEY_ORPHANS_SQL,
    integrity.orphan_cascade: integrity_sql.ORPHAN_CASCADE_SQL,
    integrity.save_foreign_keys: integrity_sql.SAVE_FOREIGN_KEYS_SQL,
    integrity.foreign_key_missing_columns: integrity_sql.FOREIGN_KEY_MISSING_COLUMNS_SQL,
    integrity.foreign_key_load_order: integrity_sql.FOREIGN_KEY_LOAD_ORDER_SQL,
    integrity.foreign_key_cycles: integrity_sql.FOREIGN_KEY_CYCLES_SQL,
    schemas.column_catalog: schemas_sql.COLUMN_CATALOG_SQL,
    schemas.snapshot_columns: schemas_sql.SNAPSHOT_COLUMNS_SQL,
    schemas.refresh_catalog: schemas_sql.REFRESH_CATALOG_SQL,
    schemas.schema_changes_since_snapshot: schemas_sql.SCHEMA_CHANGES_SINCE_SNAPSHOT_SQL,
    schemas.table_drift: schemas_sql.TABLE_DRIFT_SQL,
    schemas.column_drift: schemas_sql.COLUMN_DRIFT_SQL,
    schemas.type_drift: schemas_sql.TYPE_DRIFT_SQL,
    schemas.schema_drift: schemas_sql.SCHEMA_DRIFT_SQL,
    schemas.outdated_ignores: schemas_sql.OUTDATED_IGNORES_SQL,
    schemas.accept_drift: schemas_sql.ACCEPT_DRIFT_SQL,
    monitoring.sync_status: monitoring_sql.SYNC_STATUS_SQL,
    monitoring.tables_to_sync: monitoring_sql.TABLES_TO_SYNC_SQL,
    monitoring.copy_mode_plan: monitoring_sql.COPY_MODE_PLAN_SQL,
    monitoring.column_copy_plan: monitoring_sql.COLUMN_COPY_PLAN_SQL,
    monitoring.replication_lineage: monitoring_sql.REPLICATION_LINEAGE_SQL,
    monitoring.reconcile_counts: monitoring_sql.RECONCILE_COUNTS_SQL,
    monitoring.reconcile_counts_filtered: monitoring_sql.RECONCILE_COUNTS_FILTERED_SQL,
    monitoring.count_alerts: monitoring_sql.COUNT_ALERTS_SQL,
    monitoring.stale_alerts: monitoring_sql.STALE_ALERTS_SQL,
    monitoring.alert_report: monitoring_sql.ALERT_REPORT_SQL,
    monitoring.check_all_pairs: monitoring_sql.CHECK_ALL_PAIRS_SQL,
    history.copy_runs: history_sql.COPY_RUNS_SQL,
    history.failure_streaks: history_sql.FAILURE_STREAKS_SQL,
    history.copy_duration_model: history_sql.COPY_DURATION_MODEL_SQL,
    history.reload_forecast: history_sql.RELOAD_FORECAST_SQL,
    streams.sync_stream: streams_sql.SYNC_STREAM_SQL,
    streams.sync_stream_with_deletes: streams_sql.SYNC_STREAM_WITH_DELETES_SQL,
    streams.stream_land_changes: streams_sql.STREAM_LAND_CHANGES_SQL,
    streams.stream_orphan_watch: streams_sql.STREAM_ORPHAN_WATCH_SQL,
    streams.stream_sync_status: streams_sql.STREAM_SYNC_STATUS_SQL,
    streams.stream_copy_activity: streams_sql.STREAM_COPY_ACTIVITY_SQL,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, hub_folders):
    def check_plan(plan, tables: str) -> None:
        assert_matches_sql(
            plan(spark, hub_folders[tables]), hub_folders[tables], SQL_STATEMENTS[plan]
        )

    with started_ahead(request, spark, check_plan) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sf0.001", "awkward", "empty"])
@pytest.mark.parametrize("plan", SQL_STATEMENTS, ids=lambda plan: plan.__name__)
def test_plan_matches_its_sql(outcomes, plan, tables):
    outcomes[plan, tables].result()
