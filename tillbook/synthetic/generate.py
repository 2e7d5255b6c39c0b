"""Generate clean synthetic shop tables of any size.

Every value is derived from a hash of the seed and the row ID, so the tables are generated
independently, without a join or a shuffle, and are deterministic on any cluster.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.conventions import CANCELLED, COMPLETED, DEFAULT_SEED, PENDING, REFUNDED
from tillbook.functions.draws import to_integer, choice, uniform, weighted_choice
from tillbook.sources.schemas import CUSTOMERS, LINES, ORDERS, PRODUCTS
from tillbook.sources.shop import Shop

ROWS_PER_TASK = 2_000_000

# Value distributions for the generated data. Ranges are inclusive.
SIGNUP_DATE_RANGE = (date(2022, 1, 1), date(2024, 6, 19))
ORDER_DATE_RANGE = (date(2023, 1, 1), date(2024, 12, 1))
PRICE_CENTS_RANGE = (150_00, 15_000_00)
LINES_PER_ORDER_RANGE = (1, 5)
QUANTITY_RANGE = (1, 6)
STATUS_WEIGHTS = {COMPLETED: 85, CANCELLED: 8, REFUNDED: 4, PENDING: 3}

# Names are built from these syllables to avoid using real people's names.
SYLLABLES = [
    consonant + vowel
    for consonant in "b d f g k l m n r s t v".split()
    for vowel in "aeiou"
]
CITY_SUFFIXES = ["bridge", "field", "haven", "mouth", "wick"]
PRODUCT_TYPES_BY_CATEGORY = {
    "Audio": ["Earphones", "Radio", "Turntable"],
    "Footwear": ["Boots", "Sandals", "Slippers"],
    "Office": ["Binder", "Desk Tray", "Notebook"],
    "Pantry": ["Honey", "Lentils", "Oats"],
    "Travel": ["Backpack", "Neck Pillow", "Suitcase"],
}


@dataclass(frozen=True)
class ShopSize:
    """Row counts for the shop tables. Generated orders average about three lines each."""

    customers: int
    products: int
    orders: int

    def __post_init__(self):
        if self.orders and not (self.customers and self.products):
            raise ValueError("Orders need at least one customer and one product.")

    @classmethod
    def at_scale(cls, scale: float) -> "ShopSize":
        """Apply a scale factor to a baseline of 500 customers, 100 products and 3,000 orders."""
        return cls(
            *(max(1, int(base_count * scale)) for base_count in (500, 100, 3000))
        )

    @classmethod
    def of(cls, shop: Shop) -> "ShopSize":
        """Return the row counts of an existing shop, with at least one customer and product."""
        customer_count = max(1, shop.customers.count())
        product_count = max(1, shop.products.count())
        return cls(customer_count, product_count, shop.orders.count())


def generate_shop(
    spark: SparkSession, size: ShopSize, seed: int = DEFAULT_SEED
) -> Shop:
    """Generate the four tables with unique keys, no orphans and order lines at catalogue price."""
    dfs_by_table = {
        CUSTOMERS: _generate_customers(
            _generate_ids(spark, size.customers, "customer_id"), seed
        ),
        PRODUCTS: _generate_products(
            _generate_ids(spark, size.products, "product_id"), seed
        ),
        ORDERS: _orders(_generate_ids(spark, size.orders, "order_id"), size, seed),
        LINES: _generate_order_lines(
            _generate_ids(spark, size.orders, "order_id"), size, seed
        ),
    }
    return Shop(lambda table: dfs_by_table[table])


def _generate_ids(spark: SparkSession, num_rows: int, id_col: str) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(id_col)


def _generate_customers(ids_df: DataFrame, seed: int) -> DataFrame:
    given_name = _generate_word(seed, "given", "customer_id", 2)
    family_name = _generate_word(seed, "family", "customer_id", 3)
    city_suffix = choice(uniform(seed, "ending", "customer_id"), CITY_SUFFIXES)
    customers_df = ids_df.withColumn(
        "full_name", F.concat_ws(" ", given_name, family_name)
    )
    email_prefix = F.translate(F.lower("full_name"), " ", ".")
    return customers_df.withColumns(
        {
            "email": F.concat(email_prefix, "customer_id", F.lit("@example.com")),
            "city": F.concat(
                _generate_word(seed, "town", "customer_id", 1), city_suffix
            ),
            "signup_date": _generate_date(
                uniform(seed, "signup", "customer_id"), *SIGNUP_DATE_RANGE
            ),
        }
    )


def _generate_products(ids_df: DataFrame, seed: int) -> DataFrame:
    type_sample = uniform(seed, "kind", "product_id")
    product_type = choice(
        type_sample,
        [name for names in PRODUCT_TYPES_BY_CATEGORY.values() for name in names],
    )
    category = choice(
        type_sample,
        [
            category
            for category, names in PRODUCT_TYPES_BY_CATEGORY.items()
            for _ in names
        ],
    )
    return ids_df.withColumns(
        {
            "product_name": F.concat_ws(
                " ", _generate_word(seed, "brand", "product_id", 2), product_type
            ),
            "category": category,
            "unit_price": _generate_catalogue_price(seed),
        }
    )


def _orders(ids_df: DataFrame, size: ShopSize, seed: int) -> DataFrame:
    return ids_df.withColumns(
        {
            "customer_id": to_integer(
                uniform(seed, "buyer", "order_id"), 1, size.customers
            ),
            "order_date": _generate_date(
                uniform(seed, "day", "order_id"), *ORDER_DATE_RANGE
            ),
            "status": weighted_choice(
                uniform(seed, "status", "order_id"), STATUS_WEIGHTS
            ),
        }
    )


def _generate_order_lines(
    order_ids_df: DataFrame, size: ShopSize, seed: int
) -> DataFrame:
    first_line_id = (F.col("order_id") - 1) * max(LINES_PER_ORDER_RANGE) + 1
    line_count = to_integer(uniform(seed, "lines", "order_id"), *LINES_PER_ORDER_RANGE)
    line_ids = F.explode(F.sequence(first_line_id, first_line_id + line_count - 1))
    return (
        order_ids_df.select(line_ids.alias("order_item_id"), "order_id")
        .withColumn(
            "product_id",
            to_integer(uniform(seed, "item", "order_item_id"), 1, size.products),
        )
        .withColumn(
            "quantity",
            to_integer(uniform(seed, "quantity", "order_item_id"), *QUANTITY_RANGE),
        )
        .withColumn("unit_price", _generate_catalogue_price(seed))
    )


def _generate_catalogue_price(seed: int) -> Column:
    return to_integer(uniform(seed, "price", "product_id"), *PRICE_CENTS_RANGE) / 100


def _generate_word(seed: int, salt: str, key_col: str, num_syllables: int) -> Column:
    syllables = (
        choice(uniform(seed, f"{salt}/{n}", key_col), SYLLABLES)
        for n in range(num_syllables)
    )
    return F.initcap(F.concat(*syllables))


def _generate_date(uniform_sample: Column, start_date: date, end_date: date) -> Column:
    return F.date_add(
        F.lit(start_date),
        to_integer(uniform_sample, 0, (end_date - start_date).days).cast("int"),
    )
