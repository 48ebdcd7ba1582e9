"""Table dependency analysis: foreign key graphs and replication lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    lit,
    lower,
    to_json,
)

from keepstep.checkpoints import Checkpoint
from keepstep.functions.names import NAME_PARTS, qualified_table
from keepstep.operators.graphs import (
    compute_topological_levels,
    find_cycle_members,
    find_upstream_nodes,
)
from keepstep.operators.joins import join_skewed, look_up


def _build_edges(foreign_keys_df: DataFrame) -> DataFrame:
    """Build one graph per database. Nodes are JSON arrays of schema and table, since either may contain a dot."""

    def encode_node(role: str) -> Column:
        return to_json(array(lower(f"{role}_schema"), lower(f"{role}_table"))).alias(
            role
        )

    return foreign_keys_df.select(
        lower("database_name").alias("graph"),
        encode_node("child"),
        encode_node("parent"),
    )


def _nodes_to_tables(nodes_df: DataFrame) -> DataFrame:
    name_parts = from_json("node", "array<string>")
    return nodes_df.select(
        col("graph").alias("database_name"),
        name_parts[0].alias("schema_name"),
        name_parts[1].alias("table_name"),
        *[name for name in nodes_df.columns if name not in ("graph", "node")],
    )


def compute_load_order(foreign_keys_df: DataFrame) -> DataFrame:
    """Return the topological level (`wave`) at which each table can be loaded with foreign keys enabled.

    Parents are loaded before their children. Tables in or downstream of a cycle have no wave.
    """
    return _nodes_to_tables(compute_topological_levels(_build_edges(foreign_keys_df)))


def find_foreign_key_cycles(foreign_keys_df: DataFrame) -> DataFrame:
    """Return tables in foreign key cycles. All tables in a cycle must be loaded before any is validated."""
    cycle_members = Checkpoint(
        _nodes_to_tables(find_cycle_members(_build_edges(foreign_keys_df)))
    )
    cycle_key = ["database_name", "ring"]
    table_key = ["schema_name", "table_name"]
    cycles_df = cycle_members.rows.groupBy(cycle_key).agg(
        F.min(qualified_table(*table_key)).alias("group_name"),
        count("*").alias("group_size"),
    )
    return join_skewed(
        cycle_members.rows,
        cycles_df,
        cycle_key,
        table_key,
        table_bytes=cycle_members.size,
    ).drop("ring")


def trace_replication_lineage(links_df: DataFrame) -> DataFrame:
    """Return all upstream tables of each target, with their distance in `hops`.

    `is_origin` flags tables that are not replicas themselves. `is_failing` flags those whose own replication failed.
    """
    links_checkpoint = Checkpoint(
        links_df.filter("target IS NOT NULL").select(
            "target_table", "target", "source", "is_ok"
        )
    )
    replicas_df = links_checkpoint.rows.filter("source IS NOT NULL")
    paths_df = find_upstream_nodes(
        replicas_df.select(col("target").alias("node"), col("source").alias("upstream"))
    )
    direct_df = replicas_df.select("target_table", col("source").alias("node"))
    transitive_df = look_up(
        direct_df, paths_df.filter("node <> upstream"), ["node"], ["target_table"]
    )
    lineage_df = direct_df.select(
        "target_table", col("node").alias("upstream"), lit(1).alias("hops")
    ).union(transitive_df.select("target_table", "upstream", col("hops") + 1))
    status_df = links_checkpoint.rows.groupBy(col("target").alias("upstream")).agg(
        (count("source") == 0).alias("is_origin"),
        F.max(col("is_ok").eqNullSafe(False)).alias("is_failing"),
    )
    enriched_df = look_up(
        lineage_df,
        status_df,
        ["upstream"],
        ["target_table"],
        "left",
        table_bytes=links_checkpoint.size,
        keys_from=paths_df,
    )
    return enriched_df.select(
        "target_table",
        *[col("upstream")[part].alias(f"{part}_name") for part in NAME_PARTS],
        "hops",
        coalesce("is_origin", lit(True)).alias("is_origin"),
        coalesce("is_failing", lit(False)).alias("is_failing"),
    )
