"""Column expressions: whitespace, title case, NA tokens, money parsing, display formats."""

from wageline.functions.text import null_tokens, strip_ws, title_case
from wageline.functions.money import is_money_numeral, parse_money, money_text
from wageline.functions.headers import clean_header_name, map_headers
from wageline.functions.display import fixed_decimals

__all__ = [
    "null_tokens", "strip_ws", "title_case", "is_money_numeral", "parse_money",
    "money_text", "clean_header_name", "map_headers", "fixed_decimals",
]
