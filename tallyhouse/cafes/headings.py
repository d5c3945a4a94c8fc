"""Russian column headings for the reports shown to the café chain's managers."""

from pyspark.sql import DataFrame

HEADINGS = {
    "cafe_name": "Название заведения",
    "type_label": "Тип заведения",
    "longitude": "Долгота",
    "latitude": "Широта",
    "avg_check": "Средний чек",
    "pizzas": "Количество пицц в меню",
    "category": "Тип блюда",
    "dish": "Название пиццы",
    "price_text": "Цена",
    "name1": "Название Заведения 1",
    "name2": "Название Заведения 2",
    "distance_m": "Расстояние",
    "district_name": "Название района",
    "cafes": "Количество заведений",
}

YEARLY_HEADINGS = HEADINGS | {
    "check_year": "Год",
    "avg_check": "Средний чек в этом году",
    "previous_check": "Средний чек в предыдущем году",
    "change_pct": "Изменение среднего чека в %",
}


def with_russian_headings(report: DataFrame) -> DataFrame:
    """Rename a café report's columns to their Russian headings, where defined."""
    is_yearly = "check_year" in report.columns
    return report.withColumnsRenamed(YEARLY_HEADINGS if is_yearly else HEADINGS)
