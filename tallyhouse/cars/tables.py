"""Table definitions and constraints for the car dealer."""

from tallyhouse.operators.constraints import Constraints
from tallyhouse.sources.namespace import Table
from tallyhouse.sources.tables import SCHEMAS

STAGED_SALES = Table("staged_sales", SCHEMAS["car_sales_raw"])
STAGED_CALLS = Table("staged_calls", f"call_id bigint, {SCHEMAS['car_sales_raw']}")
QUARANTINE = Table("quarantine", f"{SCHEMAS['car_sales_raw']}, reason string")
FULLY_DISCOUNTED = Table("fully_discounted_sales", SCHEMAS["car_sales_raw"])

COUNTRIES = Table("countries", "origin_key bigint, origin string", serial="origin_key")
BRANDS = Table(
    "brands", "brand_key bigint, brand string, origin_key bigint", serial="brand_key"
)
MODELS = Table(
    "models",
    "model_key bigint, brand_key bigint, model string, gasoline_consumption decimal(4,2)",
    serial="model_key",
)
COLOURS = Table("colours", "colour_key bigint, colour string", serial="colour_key")
CUSTOMERS = Table(
    "customers",
    "customer_key bigint, first_name string, last_name string, phone string, delivery int",
    serial="customer_key",
    defaults={"delivery": 1},
)
SALES = Table(
    "sales",
    """sale_key bigint, model_key bigint, colour_key bigint, customer_key bigint,
    price decimal(9,2), discount smallint, sale_date date""",
    serial="sale_key",
    defaults={"discount": 0},
)

SHOP_TABLES = (COUNTRIES, BRANDS, MODELS, COLOURS, CUSTOMERS, SALES)

SHOP_CONSTRAINTS = (
    Constraints(COUNTRIES, unique=[["origin_key"], ["origin"]]),
    Constraints(
        BRANDS,
        unique=[["brand_key"], ["brand"]],
        parents={"origin_key": (COUNTRIES, "origin_key")},
    ),
    Constraints(
        MODELS,
        unique=[["model_key"]],
        nullable=["gasoline_consumption"],
        parents={"brand_key": (BRANDS, "brand_key")},
    ),
    Constraints(COLOURS, unique=[["colour_key"], ["colour"]]),
    Constraints(CUSTOMERS, unique=[["customer_key"]]),
    Constraints(
        SALES,
        unique=[["sale_key"]],
        parents={
            "model_key": (MODELS, "model_key"),
            "colour_key": (COLOURS, "colour_key"),
            "customer_key": (CUSTOMERS, "customer_key"),
        },
    ),
)
