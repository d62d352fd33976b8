"""Reading fields of JSON messages without losing the difference between an
absent key, a JSON null and an empty string.

A message is parsed once into ``map<string,string>``: keys keep their JSON
null values, strings keep their text and numbers or nested objects become
their JSON text.  A payload that is not a JSON object (truncated text,
arrays, scalars, blank text) parses to a null map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_map(col: Column | str) -> Column:
    """Parse JSON object text into ``map<string,string>`` (null if not one object).

    The parser ignores what follows a value.  Read as the only item of an array,
    text with anything after the object, or with a second one, is refused.  Only a
    ``]`` after the object could close that array early, so text that may have one
    must also read as the only field of an object.
    """
    col = F.col(col) if isinstance(col, str) else col
    items = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<map<string,string>>",
                        {"allowSingleQuotes": "false"})
    field = F.from_json(F.concat(F.lit('{"x":'), col, F.lit("}")), "map<string,string>",
                        {"allowSingleQuotes": "false"})
    whole = ~col.contains("]") | ~col.rlike(r"\}\s*\]") | (F.size(field) == 1)
    return F.transform(F.array(items), lambda x: F.when((F.size(x) == 1) & whole, x[0]))[0]


def key_absent(m: Column, key: str) -> Column:
    return ~F.map_contains_key(m, F.lit(key))


def key_is_null(m: Column, key: str) -> Column:
    """The key is present and holds JSON null."""
    return F.map_contains_key(m, F.lit(key)) & m[key].isNull()


def text_or_default(m: Column, key: str, default: str | None,
                    empty_is_missing: bool = True) -> Column:
    """The key's text verbatim, or ``default`` when absent, null (or empty)."""
    value = m[key]
    missing = value.isNull()
    if empty_is_missing:
        missing = missing | (value == F.lit(""))
    return F.when(missing, F.lit(default)).otherwise(value)


def parsed_once(decoded: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Make decoded columns a boundary that later filters stay above.

    Catalyst pushes a filter on a derived column below the projection that
    derives it by substituting the expression -- for decoded messages that
    means parsing the JSON again inside the filter, in the scan stage.
    Emitting the decoded columns through a one-element ``inline`` (a
    generator) keeps filters on them above it: every payload is parsed once,
    and the filter still runs before the next shuffle.  ``passthrough``
    columns (raw columns such as the topic) bypass the generator, so filters
    on them still reach the Parquet scan.
    """
    derived = [c for c in decoded.columns if c not in passthrough]
    return decoded.select(*passthrough,
                          F.inline(F.array(F.struct(*[F.col(c) for c in derived]))))
