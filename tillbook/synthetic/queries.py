"""Generate test data based on existing tables. `output_dir` defaults to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.conventions import DEFAULT_SEED
from tillbook.operators.joins import union_all
from tillbook.operators.keys import key_counts
from tillbook.quality.checks import count_orphans
from tillbook.sources.schemas import CUSTOMERS, DATABASE, LINES, ORDERS, PRODUCTS, Table
from tillbook.sources.scratch import output_store
from tillbook.sources.shop import open_shop
from tillbook.sources.store import Version
from tillbook.synthetic.defects import write_dirty_shop
from tillbook.synthetic.generate import ShopSize, generate_shop

PARENT_TABLES = {ORDERS: [CUSTOMERS], LINES: [ORDERS, PRODUCTS]}


def generate_test_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    scale: float | None = None,
) -> DataFrame:
    """Write synthetic shop tables and return the row, key and orphan counts for each.

    By default, the size is based on the tables in `input_dir`. With `scale`, it comes from
    `ShopSize.at_scale` and `input_dir` is not read.
    """
    size = (
        ShopSize.at_scale(scale) if scale else ShopSize.of(open_shop(spark, input_dir))
    )
    synthetic_shop = generate_shop(spark, size, seed)
    with output_store(spark, output_dir).publish(keep_tables=False) as staged_version:
        staged_version.replace_all(
            {
                table.name: synthetic_shop.typed(table).select(*table.columns)
                for table in DATABASE
            }
        )
    return union_all(
        _compute_integrity_metrics(staged_version, table) for table in DATABASE
    )


def inject_defects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Copy the four tables with injected defects and return the affected row count per defect."""
    return write_dirty_shop(
        open_shop(spark, input_dir), output_store(spark, output_dir), seed
    )


def _compute_integrity_metrics(version: Version, table: Table) -> DataFrame:
    df = version.read(table.name)
    orphan_counts = (
        count_orphans(df, version.read(parent.name), parent.key, parent.key).scalar()
        for parent in PARENT_TABLES.get(table, [])
    )
    return key_counts(df, table.key).select(
        F.lit(table.name).alias("table_name"),
        "*",
        sum(orphan_counts, F.lit(0)).alias("orphan_keys"),
    )
