"""A warehouse load that enforces the declared key, not-null and length constraints.

Each row is assigned the first matching outcome, and only `loaded` rows are published:

- `copy`: an exact duplicate of another row, which is validated instead.
- `not_null`, then `max_length`: violates the corresponding constraint.
- `repeated_key`: shares its primary key with another row that passed the previous checks.
- `orphan`: a fact row that references a dimension row that was not loaded.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from marketmill.datasets import to_schema_ddl
from marketmill.operators.joins import lookup_join
from marketmill.operators.unions import union_all
from marketmill.sources.warehouse import DEFAULT_SCHEMA, CatalogWarehouse, Warehouse
from marketmill.star.build import build_star
from marketmill.star.schema import (
    DIMENSIONS,
    FACT_ORDER_ITEMS,
    FOREIGN_KEYS,
    STAR_TABLES,
    UNDELIVERED_DATE_ID,
    Table,
)
from marketmill.star.tables import star_inputs
from marketmill.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    scratch_scope,
)

LOADED = "loaded"


def warehouse_enforce_constraints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Load rows that satisfy the constraints; return row counts and sales by table and outcome.

    Rejected rows overwrite `quarantine/<table>` in the same folder as the tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    warehouse = CatalogWarehouse(spark, folder, schema)
    quarantine_dir = f"{folder}/quarantine"
    load_with_constraints(
        build_star(star_inputs(spark, data_dir)), warehouse, quarantine_dir
    )
    outcomes = union_all(
        _read_stored_outcomes(table, warehouse, quarantine_dir) for table in STAR_TABLES
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count"), F.sum("total_price").alias("total_sales")
    )


def load_with_constraints(
    star: Mapping[Table, DataFrame], warehouse: Warehouse, quarantine_dir: str
) -> None:
    """Overwrite the dimensions, then the fact table. Undelivered rows get a null delivery date."""

    def publish(table: Table, validated: DataFrame) -> None:
        validated = materialize(validated.select(*table.columns, "outcome"))
        rejected = validated.dropna(subset="outcome").withColumn(
            "table_name", lit(table.name)
        )
        rejected.write.parquet(f"{quarantine_dir}/{table.name}", mode="overwrite")
        warehouse.replace(table, validated.filter(isnull("outcome")))

    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            lambda table: publish(table, _judge(table, star[table])),
            DIMENSIONS,
        )
        delivery_date_id = nullif("delivery_date_id", lit(UNDELIVERED_DATE_ID))
        facts = star[FACT_ORDER_ITEMS].withColumn("delivery_date_id", delivery_date_id)
        publish(
            FACT_ORDER_ITEMS, _mark_orphans(_judge(FACT_ORDER_ITEMS, facts), warehouse)
        )


def _judge(table: Table, df: DataFrame) -> DataFrame:
    """Add an `outcome` column from all checks except foreign keys; null means the row passed.

    Only duplicates are joined back, which keeps the joins small for mostly clean data.
    """
    row_struct = struct(*table.columns)
    numbered = materialize(df.withColumn("number", monotonically_increasing_id()))
    numbered = numbered.withColumn("whole", row_struct)
    originals = numbered.groupBy("whole").agg(
        F.min("number").alias("original"), count("*").alias("n")
    )
    validated = lookup_join(
        numbered, materialize(originals.filter("n > 1").drop("n")), "whole", "left"
    )
    validated = validated.withColumn(
        "outcome", when(col("number") != col("original"), "copy")
    )
    for kind in ("not_null", "max_length"):
        violations = [
            rule.is_broken() for rule in table.constraints if rule.kind == kind
        ]
        validated = _mark_outcome(validated, reduce(or_, violations, lit(False)), kind)
    key_counts = validated.filter(isnull("outcome")).groupBy(*table.primary_key).count()
    validated = lookup_join(
        validated,
        materialize(key_counts.filter("count > 1")),
        table.primary_key,
        "left",
    )
    return _mark_outcome(validated, isnotnull("count"), "repeated_key")


def _mark_orphans(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    for column, dimension in FOREIGN_KEYS.items():
        keys = warehouse.read(dimension).select(*dimension.primary_key, lit(True))
        facts = lookup_join(facts, keys.toDF(column, "is_known"), column, "left")
        facts = _mark_outcome(
            facts, isnotnull(column) & isnull("is_known"), "orphan"
        ).drop("is_known")
    return facts


def _mark_outcome(df: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return df.withColumn("outcome", coalesce("outcome", when(condition, outcome)))


def _read_stored_outcomes(
    table: Table, warehouse: Warehouse, quarantine_dir: str
) -> DataFrame:
    """Read the outcomes of a table's loaded and quarantined rows.

    Columns missing from the files, such as total_price in dimensions, are read as null.
    """
    columns = {"table_name": "string", "outcome": "string", "total_price": "double"}
    reader = warehouse.spark.read.schema(to_schema_ddl(columns))
    quarantined = reader.parquet(f"{quarantine_dir}/{table.name}")
    labels = {"table_name": lit(table.name), "outcome": lit(LOADED)}
    loaded = warehouse.read(table).withColumns(labels)
    return quarantined.unionByName(loaded, allowMissingColumns=True).select(*columns)
