"""Strict JSON member access built on Spark's VARIANT type.

Members are parsed into VARIANT values so that the JSON type of each member
stays visible: a typed ``from_json`` would silently turn ``7`` into ``"7"``
or refuse a whole record over one bad member.  Parsing goes through
``from_json`` with VARIANT fields, which keeps the last of repeated keys and
lets Catalyst prune members nobody reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")

# Text a string member may hold to count as a number, for the ingest's
# lenient numeric members: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"


# Quotes other than double ones, and numbers such as NaN, are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_object(text: Column, ddl: str) -> Column:
    """Parse text that is one whole JSON object into a struct; other text gives null.

    The parser stops after the first value, whatever follows it.  The text is
    therefore read as the first of two array items, the second holding the
    text's hash: only whole JSON lets the parser arrive there.
    """
    end = F.xxhash64(text)
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"#end":'), end.cast("string"), F.lit("}]")),
                        f"array<struct<{ddl}, `#end`: bigint>>", STRICT_JSON)
    return F.get(items, F.when(F.get(items, F.lit(1))["#end"] == end, F.lit(0)))


def members(text: Column, names: Iterable[str]) -> Column:
    """Parse ``text`` as a JSON object into a struct of VARIANT members.

    Missing members, and every member of text that is not a JSON object,
    come back as SQL null; a JSON null member is a VARIANT null.
    """
    return whole_object(text, ", ".join(f"`{n}`: VARIANT" for n in names))


def _type(v: Column, t: Column | None) -> Column:
    return t if t is not None else F.schema_of_variant(v)


def kind_of(v: Column, t: Column | None = None) -> Column:
    """JSON type of a VARIANT: string, number, boolean, null, object or array.

    SQL null (a missing member) gives SQL null.  ``t`` may carry the
    member's ``schema_of_variant`` when it is already computed.
    """
    t = _type(v, t)
    return (F.when(t == "STRING", F.lit("string"))
            .when(_is_number(t), F.lit("number"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array")))


def is_number_type(t: Column) -> Column:
    """Whether a ``schema_of_variant`` type names a number."""
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


_is_number = is_number_type


def as_string(v: Column, t: Column | None = None) -> Column:
    """A JSON string's content; anything else gives null."""
    return F.when(_type(v, t) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column, t: Column | None = None) -> Column:
    """A JSON number as DOUBLE; anything else gives null."""
    return F.when(_is_number(_type(v, t)), F.try_variant_get(v, "$", "double"))


def is_whole_number(v: Column, t: Column | None = None) -> Column:
    """True for a JSON number without a fraction (1.7E9 and 1772006400.0 are whole).

    VARIANT stores decimals with trailing zeros removed, so a decimal is whole
    exactly when its scale is 0; doubles (exponent forms) are checked by value.
    """
    t = _type(v, t)
    d = F.try_variant_get(v, "$", "double")
    return (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
            | t.rlike(r"^DECIMAL\([0-9]+,0\)$")
            | (t.isin("DOUBLE", "FLOAT") & (d == F.floor(d)) & ~F.isnan(d)
               & (F.abs(d) != F.lit(float("inf")))))


def as_bigint(v: Column, t: Column | None = None) -> Column:
    """A whole JSON number as BIGINT; fractions, overflow and other types give null."""
    return F.when(is_whole_number(v, t), F.try_variant_get(v, "$", "bigint"))


def lenient_double(v: Column, t: Column | None = None) -> Column:
    """A JSON number, or a string holding a decimal number, as DOUBLE."""
    t = _type(v, t)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(_is_number(t), F.try_variant_get(v, "$", "double"))
            .when((t == "STRING") & s.rlike(DECIMAL_TEXT), s.try_cast("double")))


def lenient_bigint(v: Column, t: Column | None = None) -> Column:
    """A whole JSON number, or a string holding a whole number, as BIGINT."""
    t = _type(v, t)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(is_whole_number(v, t), F.try_variant_get(v, "$", "bigint"))
            .when((t == "STRING") & s.rlike(WHOLE_TEXT), s.try_cast("bigint")))


def accepts(kind: str, v: Column, t: Column) -> Column:
    """Whether the lenient reader of ``kind`` accepts a present member, without
    extracting its value: a number or decimal-number string for doubles, a
    whole number or whole-number string for bigints, a string for text."""
    text = F.try_variant_get(v, "$", "string")
    if kind == "string":
        return t == "STRING"
    if kind == "double":
        return _is_number(t) | ((t == "STRING") & text.rlike(DECIMAL_TEXT))
    whole_text = (t == "STRING") & text.rlike(WHOLE_TEXT) & text.try_cast("bigint").isNotNull()
    return F.coalesce(is_whole_number(v, t) & F.try_variant_get(v, "$", "bigint").isNotNull(), F.lit(False)) \
        | whole_text


STRICT = {"double": as_double, "bigint": as_bigint, "string": as_string}
LENIENT = {"double": lenient_double, "bigint": lenient_bigint, "string": as_string}


def member_col(name: str) -> Column:
    """The VARIANT column :func:`with_members` made for ``name``."""
    return F.col(f"_v_{name}")


def member_type(name: str) -> Column:
    """The ``schema_of_variant`` column :func:`with_members` made for ``name``."""
    return F.col(f"_t_{name}")


def with_members(rows: DataFrame, text: Column, located: dict[str, tuple[str, str]],
                 keep: Sequence[str]) -> DataFrame:
    """Parse JSON members in stages, each computed once.

    ``located`` maps an output name to (top-level member, VARIANT path below
    it, ``$`` for the member itself).  The result holds ``keep`` plus, per
    name, ``_v_<name>`` (the VARIANT or null) and ``_t_<name>`` (its type).
    Separate projections keep the plan small: Catalyst does not merge them
    back when that would repeat the parse.
    """
    keep = list(keep)
    tops = list(dict.fromkeys(top for top, _ in located.values()))
    parsed = rows.select(*keep, members(text, tops).alias("_j"))
    found = parsed.select(*keep, *[
        (F.col("_j")[top] if path == "$" else F.try_variant_get(F.col("_j")[top], path, "variant"))
        .alias(f"_v_{name}") for name, (top, path) in located.items()])
    return found.select(*keep, *[c for name in located for c in (
        member_col(name), F.schema_of_variant(member_col(name)).alias(f"_t_{name}"))])


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object; repeated keys are allowed."""
    return whole_object(text, "`#any`: VARIANT").isNotNull()


def member_map(text: Column) -> Column:
    """MAP<STRING, VARIANT> of a JSON object's top-level members; null for other text."""
    return F.from_json(F.when(is_json_object(text), text), "MAP<STRING, VARIANT>")


def numbers_of(parsed: Column) -> Column:
    """The members of a :func:`member_map` that are JSON numbers, as MAP<STRING, DOUBLE>.

    Strings (also numeric-looking ones), booleans, nulls, objects and arrays
    are dropped.
    """
    numbers = F.map_filter(parsed, lambda k, v: _is_number(F.schema_of_variant(v)))
    return F.transform_values(numbers, lambda k, v: F.try_variant_get(v, "$", "double"))


def numeric_members(text: Column) -> Column:
    """MAP<STRING, DOUBLE> of the top-level members of a JSON object that are numbers."""
    return numbers_of(member_map(text))
