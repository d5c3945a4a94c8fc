"""Build the dimensions and the sales fact table from parsed sale records.

Sales join to customers on phone number only and to models on name only. Each sale therefore fans
out to one fact row per buyer with that number and per fuel consumption value of that model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cars.tables import BRANDS, COLOURS, COUNTRIES, CUSTOMERS, MODELS, SALES
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.session import run_concurrently
from tallyhouse.sources.namespace import Namespace, Write

BUYER_COLUMNS = ["first_name", "last_name", "phone"]
CAR_COLUMNS = ["brand", "model"]
SALE_COLUMNS = [*CAR_COLUMNS, "colour", "price", "discount", "phone", "sale_date"]


def countries(parsed: DataFrame) -> DataFrame:
    """Return the distinct ``origin`` values."""
    return parsed.select("origin").distinct()


def brands(parsed: DataFrame) -> DataFrame:
    """Return each ``brand`` with its minimum ``origin``; ``origins`` above 1 marks a conflict."""
    brand_origins = parsed.select("brand", "origin").distinct()
    return brand_origins.groupBy("brand").agg(
        F.min("origin").alias("origin"), F.count("*").alias("origins")
    )


def models(parsed: DataFrame) -> DataFrame:
    """Return one row per model and fuel consumption value, including null values."""
    return parsed.select(*CAR_COLUMNS, "gasoline_consumption").distinct()


def colours(parsed: DataFrame) -> DataFrame:
    """Return the distinct ``colour`` values."""
    return parsed.select("colour").distinct()


def get_distinct_buyers(parsed: DataFrame) -> DataFrame:
    """Return the distinct combinations of name and phone number."""
    return parsed.select(*BUYER_COLUMNS).distinct()


def get_car_variants(parsed: DataFrame) -> DataFrame:
    """Materialise the distinct car attributes so that the four car dimensions share one scan."""
    return materialise_with_stats(
        parsed.select(
            *CAR_COLUMNS, "gasoline_consumption", "colour", "origin"
        ).distinct()
    )


def select_sale_columns(parsed: DataFrame) -> DataFrame:
    """Materialise the columns ``counted_sales`` needs so that large inputs are parsed only once."""
    return materialise_with_stats(
        parsed.select(*SALE_COLUMNS, "gasoline_consumption", "first_name", "last_name")
    )


def distinct_sales(parsed: DataFrame) -> DataFrame:
    """Deduplicate sales, keeping the lowest ``sale_id`` of each."""
    return parsed.groupBy(*SALE_COLUMNS).agg(F.min("sale_id").alias("sale_id"))


def with_surrogate_keys(**dimensions: DataFrame) -> list[DataFrame]:
    """Add a surrogate key starting at 1 to each dimension, named after its keyword argument."""

    def add_surrogate_key(key_col: str) -> DataFrame:
        return materialise_with_stats(add_row_numbers(dimensions[key_col], key_col))

    return run_concurrently(
        next(iter(dimensions.values())).sparkSession, add_surrogate_key, dimensions
    )


def build_full_load_writes(parsed: DataFrame) -> list[Write]:
    """Return the writes that overwrite the five dimensions and the fact table."""
    car_variants = get_car_variants(parsed)
    country_dim, brand_dim, model_dim, colour_dim, customer_dim = with_surrogate_keys(
        origin_key=countries(car_variants),
        brand_key=brands(car_variants),
        model_key=models(car_variants),
        colour_key=colours(car_variants),
        customer_key=get_distinct_buyers(parsed),
    )
    return [
        COUNTRIES.replace(country_dim),
        BRANDS.replace(lookup(brand_dim, country_dim, "origin")),
        MODELS.replace(lookup(model_dim, brand_dim, "brand")),
        COLOURS.replace(colour_dim),
        CUSTOMERS.replace(customer_dim),
        SALES.replace(
            add_row_numbers(
                resolve_dimension_keys(parsed, colour_dim, model_dim, customer_dim),
                "sale_key",
            )
        ),
    ]


def resolve_dimension_keys(
    parsed: DataFrame,
    colour_dim: DataFrame,
    model_dim: DataFrame,
    customer_dim: DataFrame,
) -> DataFrame:
    """Deduplicate sales and replace natural keys with the surrogate keys of all matching rows."""
    sales = parsed.select(*SALE_COLUMNS).distinct()
    for dimension, join_keys in (
        (colour_dim, "colour"),
        (model_dim, CAR_COLUMNS),
        (customer_dim, "phone"),
    ):
        sales = lookup(sales, dimension, join_keys)
    return sales.select(
        "model_key", "colour_key", "customer_key", "price", "discount", "sale_date"
    )


def read_denormalised_sales(namespace: Namespace) -> DataFrame:
    """Read the sales fact table joined to its model, brand, colour and customer dimensions."""
    sales = lookup(
        read_sales_with_models(namespace), namespace.read(COLOURS), "colour_key"
    )
    return lookup(sales, namespace.read(CUSTOMERS), "customer_key")


def read_sales_with_models(namespace: Namespace) -> DataFrame:
    """Read the sales fact table joined to its model and brand dimensions."""
    sales = lookup(namespace.read(SALES), namespace.read(MODELS), "model_key")
    return lookup(sales, namespace.read(BRANDS), "brand_key")


def merge_customers(namespace: Namespace, parsed: DataFrame, delivery: int) -> None:
    """Insert a batch's new buyers into the customer table. Existing keys never change."""
    namespace.create(CUSTOMERS)
    new_buyers = get_distinct_buyers(parsed).join(
        namespace.read(CUSTOMERS), BUYER_COLUMNS, "left_anti"
    )
    keyed_buyers = add_row_numbers(
        new_buyers, "customer_key", start=namespace.next_key(CUSTOMERS)
    )
    namespace.publish(
        CUSTOMERS.append(keyed_buyers.withColumn("delivery", F.lit(delivery)))
    )


def count_sale_copies_per_buyer(sales: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the distinct ``sales`` with their fact table row count per buyer in ``copies``.

    Counts refer to the fact table for all ``parsed`` records, so reports do not have to build it.
    """
    with_copies = _multiply_copies_by_matches(
        sales.withColumn("copies", F.lit(1)), models(parsed), CAR_COLUMNS
    )
    return with_copies.select(*SALE_COLUMNS, "copies").distinct()


def counted_sales(sales: DataFrame, parsed: DataFrame) -> DataFrame:
    """Like ``count_sale_copies_per_buyer``, but count across all buyers sharing a phone number."""
    with_copies = _multiply_copies_by_matches(
        sales.withColumn("copies", F.lit(1)), models(parsed), CAR_COLUMNS
    )
    return (
        _multiply_copies_by_matches(with_copies, get_distinct_buyers(parsed), ["phone"])
        .select(*SALE_COLUMNS, "copies")
        .distinct()
    )


def _multiply_copies_by_matches(
    sales: DataFrame, dimension: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Multiply ``copies`` by the number of matching dimension rows. Duplicate keys are rare."""
    duplicate_keys = dimension.groupBy(*join_keys).count().filter(F.col("count") > 1)
    joined = lookup(sales, materialise_with_stats(duplicate_keys), join_keys, "left")
    copies = F.col("copies") * F.coalesce("count", F.lit(1))
    return joined.withColumn("copies", copies).drop("count")
