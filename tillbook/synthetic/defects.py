"""Inject known data quality defects at configured rates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.conventions import DEFAULT_SEED
from tillbook.functions.draws import to_integer, choice, uniform
from tillbook.operators.joins import union_all
from tillbook.operators.keys import find_unused_ids
from tillbook.operators.ordered import split_ordered_blocks, running_sum
from tillbook.sources.schemas import CUSTOMERS, LINES, ORDERS, PRODUCTS, Table
from tillbook.sources.shop import Shop
from tillbook.sources.store import Store

FUTURE_DATE = "2031-01-01"
PRICE_FACTOR_RANGE = (0.8, 1.2)
ORPHAN_ID_POOL_SIZE = 10_000

# Maps a value and a uniform random draw to a corrupted value.
ColumnTransform = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Defect:
    """A defect applied to a fraction of rows, sampled independently of other defects."""

    name: str
    rate: float

    def chooses(self, key: str, seed: int) -> Column:
        """Return the sampling predicate, which is deterministic for a given row key and seed."""
        return uniform(seed, self.name, key) < self.rate


@dataclass(frozen=True)
class ColumnDefect(Defect):
    """A defect that modifies one column. Nulls are preserved."""

    column: str
    change: ColumnTransform


@dataclass(frozen=True)
class DuplicateRowDefect(Defect):
    """A defect that duplicates rows after column defects, with sequential keys from `first_id`."""

    first_id: int


def inject_defects(
    df: DataFrame, key: str, defects: Sequence[Defect], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject defects into any table with primary key `key`. Unsampled rows are unchanged."""
    dtypes = dict(df.dtypes)
    for defect in defects:
        if isinstance(defect, ColumnDefect):
            value = F.col(defect.column)
            corrupted = defect.change(value, uniform(seed, f"{defect.name}/how", key))
            is_affected = defect.chooses(key, seed) & value.isNotNull()
            new_value = F.when(
                is_affected, corrupted.try_cast(dtypes[defect.column])
            ).otherwise(value)
            df = df.withColumn(defect.column, new_value)
    duplicate_defects = (
        defect for defect in defects if isinstance(defect, DuplicateRowDefect)
    )
    return union_all(
        [df, *(_copies(df, key, defect, seed) for defect in duplicate_defects)]
    )


def count_defects(
    df: DataFrame, key: str, defects: Sequence[Defect], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the total (`table_rows`) and sampled (`chosen_rows`) row counts for each defect."""
    counts = (
        F.struct(
            F.lit(defect.name).alias("defect"),
            F.count("*").alias("table_rows"),
            F.count_if(defect.chooses(key, seed)).alias("chosen_rows"),
        )
        for defect in defects
    )
    return df.select(F.inline(F.array(*counts)))


def build_shop_defects(shop: Shop) -> dict[Table, list[Defect]]:
    """Build the per-table defects covered by the standard checks, at realistic rates."""
    unused_customer_ids = find_unused_ids(
        shop.customers, "customer_id", ORPHAN_ID_POOL_SIZE + shop.customers.count()
    )
    unused_product_ids = find_unused_ids(
        shop.products, "product_id", ORPHAN_ID_POOL_SIZE
    )
    return {
        CUSTOMERS: [
            ColumnDefect(
                "upper_name", 0.10, "full_name", lambda name, _: F.upper(name)
            ),
            ColumnDefect(
                "padded_name", 0.10, "full_name", lambda name, _: _pad_with_spaces(name)
            ),
            ColumnDefect("null_email", 0.08, "email", _set_null),
            ColumnDefect("null_city", 1 / 12, "city", _set_null),
            ColumnDefect("respelled_city", 1 / 4, "city", _vary_case_or_whitespace),
            DuplicateRowDefect(
                "reregistered", 0.03, unused_customer_ids.start + ORPHAN_ID_POOL_SIZE
            ),
        ],
        PRODUCTS: [
            ColumnDefect("null_price", 0.03, "unit_price", _set_null),
            ColumnDefect("negative_price", 0.02, "unit_price", _make_negative),
            ColumnDefect(
                "respelled_category", 2 / 3, "category", _vary_case_or_whitespace
            ),
        ],
        ORDERS: [
            ColumnDefect(
                "orphan_customer",
                0.02,
                "customer_id",
                _make_orphan_key_transform(unused_customer_ids),
            ),
            ColumnDefect(
                "future_date", 0.005, "order_date", lambda _date, _: F.lit(FUTURE_DATE)
            ),
        ],
        LINES: [
            ColumnDefect("negative_quantity", 0.01, "quantity", _make_negative),
            ColumnDefect(
                "orphan_product",
                0.01,
                "product_id",
                _make_orphan_key_transform(unused_product_ids),
            ),
            ColumnDefect("scaled_price", 0.03, "unit_price", _scale_price),
        ],
    }


def write_dirty_shop(shop: Shop, store: Store, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write copies of the four tables with injected defects, and return the defect counts."""
    table_defects = build_shop_defects(shop).items()
    with store.publish() as draft:
        draft.replace_all(
            {
                table.name: inject_defects(shop.raw(table), table.key, defects, seed)
                for table, defects in table_defects
            }
        )
    return union_all(
        count_defects(shop.raw(table), table.key, defects, seed)
        for table, defects in table_defects
    )


def _copies(
    df: DataFrame, key: str, defect: DuplicateRowDefect, seed: int
) -> DataFrame:
    sampled_blocks = split_ordered_blocks(df.where(defect.chooses(key, seed)), [key])
    numbered_df = sampled_blocks.scan(_number=running_sum(F.lit(1))).rows
    return numbered_df.withColumn(key, F.col("_number") - 1 + defect.first_id).drop(
        "_number"
    )


def _set_null(_value: Column, _draw: Column) -> Column:
    return F.lit(None)


def _make_negative(value: Column, _draw: Column) -> Column:
    return F.when(value > 0, -value).otherwise(value)


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _vary_case_or_whitespace(text: Column, draw: Column) -> Column:
    return choice(draw, [F.lower(text), F.upper(text), _pad_with_spaces(text)])


def _scale_price(price: Column, draw: Column) -> Column:
    low, high = PRICE_FACTOR_RANGE
    return F.round(price * (low + draw * (high - low)), 2)


def _make_orphan_key_transform(unused_ids: range) -> ColumnTransform:
    return lambda _id, draw: to_integer(
        draw, unused_ids.start, unused_ids.start + ORPHAN_ID_POOL_SIZE - 1
    )
