"""Reference DuckDB SQL for the car queries, used to compute expected results in tests.

Surrogate keys are omitted because they are assigned in arbitrary order.
"""

from tallyhouse.functions.duckdb_sql import rounded_mean_amount, rounded

NORMALISED = """
WITH parsed AS (
    SELECT *,
        regexp_extract(auto, '(?s)^([^ ,]*) ([^,]*),.?(.*)$', ['brand', 'model', 'colour']) AS car,
        car['brand'] AS brand, car['model'] AS model, car['colour'] AS colour,
        regexp_replace(person, '^(?i:mr\\.|mrs\\.|dr\\.|miss)( |$)', '') AS untitled,
        string_split(untitled, ' ') AS words,
        coalesce(words[1], '') AS first_name, coalesce(words[2], '') AS last_name,
        coalesce(brand_origin, 'Germany') AS origin
    FROM car_sales_raw
    WHERE COLUMNS(['price', 'sale_date', 'person', 'phone', 'discount']) IS NOT NULL
        AND coalesce(gasoline_consumption, 1) > 0 AND regexp_matches(auto, '^[^,]* [^,]*,')
),
brands AS (
    SELECT brand, min(origin) AS origin, count(DISTINCT origin) AS origins
    FROM parsed GROUP BY brand
),
models AS (SELECT DISTINCT brand, model, gasoline_consumption FROM parsed),
buyers AS (SELECT DISTINCT first_name, last_name, phone FROM parsed),
sales AS (
    SELECT brand, model, gasoline_consumption, colour, price, discount, first_name, last_name,
        phone, sale_date
    FROM (SELECT DISTINCT brand, model, colour, price, discount, phone, sale_date FROM parsed)
    JOIN models USING (brand, model) JOIN buyers USING (phone)
)"""

COUNTRIES = f"{NORMALISED} SELECT DISTINCT origin FROM parsed"
BRANDS = f"{NORMALISED} SELECT * FROM brands"
MODELS = f"{NORMALISED} SELECT * FROM models"
COLOURS = f"{NORMALISED} SELECT DISTINCT colour FROM parsed"
CUSTOMERS = f"{NORMALISED} SELECT * FROM buyers"
SALES_FACT = f"{NORMALISED} SELECT * FROM sales"

CUSTOMERS_MERGE = f"""{NORMALISED}
SELECT first_name, last_name, phone, if(min(sale_date) < DATE '2023-01-01', 1, 2) AS delivery
FROM parsed GROUP BY ALL
"""

RULE_VIOLATIONS = """
SELECT sale_id, broken.column_name, broken.rule
FROM (
    SELECT sale_id, unnest([
        ('auto', 'not_null', auto IS NULL),
        ('price', 'not_null', price IS NULL),
        ('sale_date', 'not_null', sale_date IS NULL),
        ('person', 'not_null', person IS NULL),
        ('phone', 'not_null', phone IS NULL),
        ('discount', 'not_null', discount IS NULL),
        ('phone', 'max_length', length(phone) > 25),
        ('gasoline_consumption', 'range', gasoline_consumption <= 0),
        ('auto', 'format', NOT regexp_matches(auto, '^[^,]* [^,]*,'))
    ]::STRUCT(column_name VARCHAR, rule VARCHAR, applies BOOLEAN)[]) AS broken
    FROM car_sales_raw
)
WHERE broken.applies
"""

UNREPRODUCED_SALES = f"""{NORMALISED}
SELECT * EXCLUDE (sale_id) FROM car_sales_raw
EXCEPT
SELECT format('{{}} {{}}, {{}}', brand, model, colour), gasoline_consumption, price, sale_date,
    first_name || ' ' || last_name, phone, discount, origin
FROM sales JOIN brands USING (brand)
"""

NULL_SHARE = f"""{NORMALISED}
SELECT count(*) AS models,
    {rounded("100 * count_if(gasoline_consumption IS NULL)", "count(*)")}::INTEGER AS null_percent
FROM models
"""

BRAND_YEAR_PRICE = f"""{NORMALISED}
SELECT brand, year(sale_date)::INTEGER AS sale_year,
    {rounded_mean_amount("price", "DECIMAL(9, 2)")} AS price_avg
FROM sales GROUP BY ALL ORDER BY ALL
"""

MONTHLY_PRICE = f"""{NORMALISED},
months AS (
    SELECT month(sale_date)::INTEGER AS sale_month, 2022 AS sale_year,
        {rounded_mean_amount("price", "DECIMAL(9, 2)")} AS price_avg
    FROM sales WHERE year(sale_date) = 2022 GROUP BY sale_month
)
SELECT * FROM months
UNION ALL
SELECT NULL, NULL, NULL WHERE (SELECT count(*) FROM months) < 12
"""

BY_CUSTOMER = f"""{NORMALISED}
SELECT first_name || ' ' || last_name AS person, phone,
    array_to_string(list_sort(list(brand || ' ' || model)), ', ') AS cars
FROM sales GROUP BY first_name, last_name, phone
"""

FULL_PRICE = (
    f"({rounded('price::DECIMAL(18, 2) * 10000', '100 - discount')}::BIGINT * 0.01)"
)

ORIGIN_PRICE_RANGE = f"""{NORMALISED},
full_prices AS (
    SELECT brands.origin, {FULL_PRICE} AS amount FROM parsed JOIN brands USING (brand)
    UNION ALL
    SELECT origin, NULL FROM parsed
)
SELECT origin AS brand_origin, max(amount)::DECIMAL(12, 2) AS price_max,
    min(amount)::DECIMAL(12, 2) AS price_min
FROM full_prices GROUP BY origin
"""

PHONE_PREFIX_COUNT = f"""{NORMALISED}
SELECT count(*) AS customers FROM buyers WHERE starts_with(phone, '+1')
"""
