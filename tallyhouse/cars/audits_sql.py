"""DuckDB reference queries for the car audits, used to compute expected results in tests."""

from tallyhouse.cars.queries_sql import NORMALISED, UNREPRODUCED_SALES

PARSED_DESCRIPTIONS = f"""{NORMALISED}
SELECT auto, brand, model, colour, count(*) AS records FROM parsed GROUP BY ALL
"""

BRAND_SPELLINGS = f"""{NORMALISED}
SELECT lower(brand) AS folded_brand, count(DISTINCT brand) AS spellings, count(*) AS records
FROM parsed GROUP BY ALL HAVING spellings > 1
"""

ASSUMED_ORIGINS = f"""{NORMALISED}
SELECT brand, origin, count(*) AS records, count(*) - count(brand_origin) AS assumed
FROM parsed JOIN brands USING (brand, origin) GROUP BY ALL
"""

PHONE_EXTENSIONS = """
SELECT DISTINCT phone, unnest(regexp_extract(phone, '(?s)^(.*?)x(.*)$', ['number', 'extension']))
FROM car_sales_raw WHERE contains(phone, 'x')
"""

RESENT_SALES = """
SELECT sale_id, min(sale_id) OVER (
    PARTITION BY auto, gasoline_consumption, price, sale_date, person, phone, discount, brand_origin
) AS original_id
FROM car_sales_raw QUALIFY sale_id > original_id
"""

MISSING_FROM_SHOP = UNREPRODUCED_SALES
