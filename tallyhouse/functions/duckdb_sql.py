"""Shared SQL fragments for the DuckDB reference queries used in tests."""

UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def rounded(numerator: str, denominator: str) -> str:
    """Divide two integers and round half away from zero, using only integer arithmetic."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)::HUGEINT"
    return f"(sign({num} * {denom}) * ((2 * abs({num}) + abs({denom})) // (2 * abs({denom}))))"


def rounded_mean_amount(value: str, result_type: str) -> str:
    """Aggregate two-decimal amounts to their exact mean, rounded to two decimals."""
    return f"({rounded(f'sum({value}) * 100', f'count({value})')}::BIGINT * 0.01)::{result_type}"


def parse_iso_date(text: str) -> str:
    """Parse a yyyy-mm-dd date, returning null for invalid input."""
    return f"try_cast(nullif(regexp_extract({text}, '^\\d{{4}}-\\d\\d-\\d\\d$'), '') AS DATE)"


def select_distinct_calls(call_name: str) -> str:
    """Select distinct ``call_name`` calls, with their JSON arguments as ``doc`` if valid."""
    return f"""
    SELECT DISTINCT call_id, called_at, try_cast(args AS JSON) AS doc
    FROM write_calls WHERE call_name = '{call_name}'"""


def select_typed_calls(call_name: str, **fields: str) -> str:
    """Select distinct calls with their typed fields and a ``well_formed`` flag."""
    field_exprs = {
        name: _json_value(name, field_type) for name, field_type in fields.items()
    }
    columns = "".join(f", {expr} AS {name}" for name, expr in field_exprs.items())
    type_checks = "".join(
        f" AND ((doc ->> '{name}') IS NULL OR {name} IS NOT NULL)" for name in fields
    )
    return f"""
    SELECT call_id, called_at{columns},
        coalesce(json_type(doc) = 'OBJECT'{type_checks}, false) AS well_formed
    FROM ({select_distinct_calls(call_name)})"""


def _json_value(name: str, field_type: str) -> str:
    text = f"CASE WHEN json_type(doc, '{name}') = 'VARCHAR' THEN doc ->> '{name}' END"
    token = f"(doc -> '{name}')::VARCHAR"
    integer_token = f"CASE WHEN regexp_full_match({token}, '-?\\d+') THEN {token} END"
    return {
        "text": text,
        "id": f"lower({text})",
        "uuid": f"CASE WHEN regexp_full_match({text}, '{UUID_PATTERN}') THEN lower({text}) END",
        "day": parse_iso_date(text),
        "int": f"try_cast({integer_token} AS INTEGER)",
        "bigint": f"try_cast({integer_token} AS BIGINT)",
        "money": f"try_cast({token} AS DECIMAL(14, 2))",
    }[field_type]
