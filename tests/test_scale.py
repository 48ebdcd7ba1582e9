"""Tests for scalability: column pruning, predicate pushdown, avoiding payload shuffles and handling skewed keys."""

import re

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    struct,
)

from keepstep import Mark, TableSpec
from keepstep.checkpoints import Checkpoint
from keepstep.jobs.merge import get_merge_candidates
from keepstep.jobs.screening import validate_rows
from keepstep.operators import compare
from keepstep.operators.batches import get_keyset_page
from keepstep.operators.changes import get_changes_since, get_latest_per_key
from keepstep.operators.joins import BROADCAST_LIMIT_BYTES, join_groups, look_up
from keepstep.operators.mapping import ColumnMapping
from keepstep.operators.merge import (
    apply_edits,
    compute_delete_edits,
    compute_upsert_edits,
)
from keepstep.operators.ordering import with_previous_row
from keepstep.plans import comparisons, copies, databases, extracts, history, schemas
from keepstep.plans.hub import (
    EMAIL_CONTENT_COLUMNS,
    EMAIL_TARGET_SPEC_OPTIONS,
    SCHEMAS,
    Hub,
)
from keepstep.sources import Edits
from tests.support import assert_rows_equal, get_data_root, create_df, get_query_plan


@pytest.fixture
def folder() -> str:
    return str(get_data_root() / "sf0.001")


@pytest.fixture
def hub(spark, folder, settings) -> Hub:
    """Return a Hub whose session has automatic broadcast joins disabled."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Hub(spark, folder)


@pytest.fixture
def spec(spark) -> TableSpec:
    return TableSpec(SCHEMAS["tgt_email_log"], **EMAIL_TARGET_SPEC_OPTIONS)


def get_read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))


def test_version_bounds_are_pushed_down_to_scan(hub):
    plan = get_query_plan(
        get_changes_since(
            hub.read("src_email_log"), "row_version", Mark("5"), Mark("9")
        )
    )
    assert "GreaterThan(row_version,5), LessThanOrEqual(row_version,9)" in plan


def test_all_table_read_paths_prune_columns(spark, folder):
    expected_schema = "id:bigint,recipient_address:string,sent_at:timestamp_ntz,modified_at:timestamp_ntz"
    assert (
        get_read_schemas(databases.read_table(spark, folder)) == [expected_schema] * 3
    )


def test_merge_planning_prunes_target_payload_columns(hub, spec):
    target_df = hub.read("tgt_email_log")
    source_df = hub.read("src_email_log")
    assert (
        get_read_schemas(compute_delete_edits(target_df, source_df, spec))
        == ["id:bigint"] * 2
    )
    assert "id:bigint,mail_seq:bigint,note:string" in get_read_schemas(
        compute_upsert_edits(target_df, source_df.drop("relay_reply"), spec)
    )


def test_small_edits_avoid_shuffle_and_large_edits_avoid_broadcast(hub, spec):
    target_df = hub.read("tgt_email_log")
    with Checkpoint(
        compute_upsert_edits(
            target_df, hub.read("src_email_log").drop("relay_reply"), spec
        )
    ) as edits:
        assert "hashpartitioning" not in get_query_plan(
            apply_edits(target_df, edits.rows, spec, BROADCAST_LIMIT_BYTES)
        )
        assert "Broadcast" not in get_query_plan(
            apply_edits(target_df, edits.rows, spec, BROADCAST_LIMIT_BYTES + 1)
        )


def test_unchanged_rows_of_partitioned_table_are_not_shuffled(hub, spec):
    target_df = hub.read("tgt_email_log")
    with Checkpoint(
        compute_upsert_edits(
            target_df, hub.read("src_email_log").drop("relay_reply"), spec
        )
    ) as checkpoint:
        edits = Edits(
            checkpoint.rows, spec, spec.columns, [0], checkpoint.count, key_bytes=1
        )
        unchanged_plan, upserted_plan = get_query_plan(
            edits.applied_to(target_df, ["template_id"]), "simple"
        ).split("\n   +- ")
    assert "partitioning" not in unchanged_plan and re.search(
        r"rangepartitioning\(template_id.*, id#", upserted_plan
    )


def test_changed_key_range_is_pushed_down_to_target_scan(spark, hub, spec):
    changes_df = create_df(spark, "id bigint", (70,), (-3,), (5,))
    validated = validate_rows(
        changes_df, ColumnMapping(changes_df.schema, spec), ["id"]
    )
    candidates_df = get_merge_candidates(
        hub.read("tgt_email_log"), changes_df, spec, validated.count, validated.key_span
    )
    assert "GreaterThanOrEqual(id,-3), LessThanOrEqual(id,70)" in get_query_plan(
        candidates_df
    )


def test_checkpoint_reports_uncompressed_size(spark):
    text = repeat(lit("é"), 5000)
    df = spark.range(100).select(
        text.alias("a"), struct(text).alias("b"), array(text).alias("c")
    )
    with Checkpoint(df) as checkpoint:
        assert checkpoint.size > 100 * 3 * 10_000


def test_old_versions_are_dropped_before_shuffle(hub):
    plan = get_query_plan(
        get_latest_per_key(hub.read("email_log_feed"), ["id"], "row_version"), "simple"
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "plan",
    [
        copies.copy_batched,
        extracts.batch_ranges_with_ties,
        history.copy_runs,
        comparisons.range_reconcile,
    ],
)
def test_plan_avoids_single_partition_python_udfs_and_cross_joins(spark, folder, plan):
    assert not re.search(
        "SinglePartition|Python|Cartesian|NestedLoop",
        get_query_plan(plan(spark, folder)),
    )


@pytest.mark.parametrize(
    ("plan", "step"),
    [
        (schemas.schema_drift, r"Generate explode\(regexp_extract_all"),
        (history.copy_runs, "FileScan"),
        (history.copy_duration_model, "FileScan"),
    ],
)
def test_expensive_shared_subplan_runs_once(spark, folder, plan, step):
    df = plan(spark, folder)
    df.collect()
    assert (
        len(
            re.findall(
                step, get_query_plan(df, "simple").split("== Initial Plan ==")[0]
            )
        )
        == 1
    )


@pytest.mark.parametrize("join", [look_up, join_groups])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_balances_partitions_and_matches_plain_join(
    spark, hub, settings, join, how
):
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6000).withColumn(
        "k", expr("CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END")
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS k", "-id AS fact")
    joined_df = join(skewed_df, lookup_df, ["k"], ["id"], how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "k", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_window_over_skewed_group_balances_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6000).withColumn("g", expr("if(id % 3 = 0, id, -1)"))
    lagged_df = with_previous_row(skewed_df, "g", "id", ["id"])
    partition_sizes = [
        row[1]
        for row in lagged_df.groupBy(spark_partition_id())
        .agg(count("previous"))
        .collect()
    ]
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_salted_join_never_broadcasts_large_side(spark):
    underestimated_df = spark.range(3).select(
        explode(sequence(col("id"), lit(100))).alias("k")
    )
    assert "Broadcast" not in get_query_plan(
        join_groups(underestimated_df, spark.range(10**9).toDF("k"), ["k"], ["k"])
    )
    lookup_df = spark.range(10**9).selectExpr("id AS k", "nullif(id, 7) AS fact")
    assert "Broadcast" not in get_query_plan(
        join_groups(underestimated_df, lookup_df, ["k"], ["k"]).filter("fact > 0")
    )


@pytest.mark.parametrize(
    "plan", [schemas.schema_drift, schemas.schema_changes_since_snapshot]
)
def test_filters_do_not_reparse_snapshots(spark, folder, plan):
    assert not re.search(
        "Condition : .*substring_index", get_query_plan(plan(spark, folder))
    )


def test_full_keyset_page_is_planned_as_filtered_scan(hub):
    source_df = hub.read("src_email_log")
    page_df = get_keyset_page(source_df, "id", Mark("5"), 300)
    assert not re.search("TakeOrdered|Exchange|Limit", get_query_plan(page_df))
    assert_rows_equal(page_df, source_df.filter("id > 5").orderBy("id").limit(300))


@pytest.mark.parametrize(
    "comparison",
    [
        lambda source, target: compare.diff_rows(
            source, target, ["id"], EMAIL_CONTENT_COLUMNS
        ),
        lambda source, target: compare.reconcile_columns(
            source, target, ["id"], EMAIL_CONTENT_COLUMNS
        ),
        lambda source, target: compare.preview_sync(
            source, target, ["id"], EMAIL_CONTENT_COLUMNS, "row_version", 5
        ),
        lambda source, target: compare.diff_rows_without_key(
            source.select(*EMAIL_CONTENT_COLUMNS), target
        ),
    ],
)
def test_full_table_comparison_shuffles_only_keys_and_hashes(
    hub, monkeypatch, comparison
):
    captured_dfs = []
    monkeypatch.setattr(
        compare,
        "Checkpoint",
        lambda df, **kwargs: captured_dfs.append(df) or Checkpoint(df, **kwargs),
    )
    captured_dfs.append(
        comparison(hub.read("src_email_log"), hub.read("tgt_email_log"))
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(captured_dfs[0])
    )
    assert shuffle_inputs and not any(
        name in columns for columns in shuffle_inputs for name in EMAIL_CONTENT_COLUMNS
    )
    assert "xxhash64" in get_query_plan(captured_dfs[0])
