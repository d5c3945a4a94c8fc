"""DuckDB reference queries for the car insights, used to compute expected results in tests."""

from tallyhouse.cars.queries_sql import FULL_PRICE, NORMALISED
from tallyhouse.functions.duckdb_sql import rounded_mean_amount

_SOLD = f"""{NORMALISED},
sold AS (
    SELECT DISTINCT ON (brand, model, colour, price, discount, phone, sale_date) *
    FROM parsed ORDER BY sale_id
)"""

MONTHLY_VOLUME = f"""{_SOLD}
SELECT year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month,
    count(*) AS sales, sum(price) AS revenue
FROM sold GROUP BY ALL
"""

BRAND_RANKING = f"""{_SOLD}
SELECT *, (rank() OVER (PARTITION BY sale_year ORDER BY sales DESC))::INTEGER AS place
FROM (
    SELECT year(sale_date)::INTEGER AS sale_year, brand, count(*) AS sales FROM sold GROUP BY ALL
)
"""

MODEL_COLOURS = f"""{_SOLD}
SELECT brand, model, string_agg(DISTINCT colour, ', ' ORDER BY colour) AS colours
FROM sold GROUP BY ALL
"""

DISCOUNT_BANDS = f"""{_SOLD}
SELECT brand,
    CASE
        WHEN discount >= 100 THEN 'full' WHEN discount > 10 THEN 'large'
        WHEN discount > 0 THEN 'small' ELSE 'none'
    END AS band,
    count(*) AS sales
FROM sold GROUP BY ALL
"""

COST_OF_DISCOUNTS = f"""{_SOLD}
SELECT year(sale_date)::INTEGER AS sale_year, sum(price) AS revenue,
    sum({FULL_PRICE} - price) AS forgone
FROM sold GROUP BY ALL
"""

BARGAINS = f"""{_SOLD},
dated AS (SELECT *, year(sale_date)::INTEGER AS sale_year FROM sold),
means AS (
    SELECT brand, model, sale_year, {rounded_mean_amount("price", "DECIMAL(9, 2)")} AS usual_price
    FROM dated GROUP BY ALL
)
SELECT sale_id, brand, model, sale_year, price, usual_price
FROM dated JOIN means USING (brand, model, sale_year) WHERE price < usual_price * 0.8
"""
