"""Text forms and parsing rules shared by the loaders.

Numbers and times are rendered with fixed patterns so row keys do not depend on
how an engine prints a double, and text fields parse by explicit patterns so a
value is either read exactly or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Accepted text shapes.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"  # digits, optionally an integral decimal such as 1.0
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"  # plain decimal number, no exponent
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Tokens that stand for a missing value in the trip CSV files.
NULL_TOKENS = ["", "NA", "N/A"]


def two_decimals(c: Column) -> Column:
    """A double with two decimals; null stays null (``format_string`` alone would print it)."""
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def time_text(c: Column, time_format: str = TIME_FORMAT) -> Column:
    """A zone-less time to the second, as it stands: ``date_format`` would move it across clock changes."""
    text = F.substring(c.cast("string"), 1, 19)
    return F.replace(text, F.lit(" "), F.lit("T")) if time_format == ISO_TIME_FORMAT else text


def text_of(c: Column, kind: str, time_format: str = TIME_FORMAT) -> Column:
    """Fixed text form of a value: integers in decimal, doubles with two decimals,
    times by ``time_format``, null as the empty string."""
    if kind in ("bigint", "int"):
        s = c.cast("string")
    elif kind == "double":
        s = two_decimals(c)
    elif kind == "timestamp_ntz":
        s = time_text(c, time_format)
    else:
        s = c.cast("string")
    return F.coalesce(s, F.lit(""))


def clean_blank(c: Column) -> Column:
    """Trim blanks, tabs and carriage returns from both ends."""
    return F.btrim(c, F.lit(" \t\r"))


def parse_integer(s: Column) -> Column:
    """Integer text (optionally an integral decimal) to bigint; anything else null."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_double(s: Column) -> Column:
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_time(s: Column) -> Column:
    return F.when(s.rlike(TIME_PATTERN), s.try_cast("timestamp_ntz"))


def parse_typed(s: Column, kind: str) -> Column:
    """Parse already-trimmed, non-null text by the lake type; null when it fails."""
    if kind in ("bigint", "int"):
        return parse_integer(s).cast(kind)
    if kind == "double":
        return parse_double(s)
    if kind == "timestamp_ntz":
        return parse_time(s)
    return s


def lenient(c: Column, kind: str, null_tokens: list[str] | None = None) -> Column:
    """Trim, turn empty (and the given null tokens) into null, parse or null."""
    t = clean_blank(c)
    tokens = [""] if null_tokens is None else null_tokens
    t = F.when(~t.isin(tokens), t)
    return parse_typed(t, kind)


def money(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Double to decimal, rounded half away from zero."""
    return F.round(c.cast(f"decimal(38,10)"), scale).cast(f"decimal({precision},{scale})")


def is_whole_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; JSON parsing alone ignores what follows the first.

    The text is parsed as the first of two array elements, the second being its own
    hash: anything before or after the value breaks the array or changes its size.
    """
    seal = F.md5(text)
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')),
        "array<string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == seal), F.lit(False))
