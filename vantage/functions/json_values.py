"""JSON values compared by what they mean: numbers exactly, objects whatever their field order.

JSON readers turn some numbers into floating point, which loses digits. Here every number
is first written in one plain spelling and marked as text; only then is the JSON parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vantage.functions.config import allow_repeated_fields

# Marks a number written as text. Unicode reserves this code point for use inside a program.
_NUMBER = "\U0010ffff"
_TOKENS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\s\[\]{},:]+|[\[\]{},:])'
# Whole numbers and fractions that are spelled plainly already.
_PLAIN = r"^(0|-?[1-9][0-9]{0,29}|-?(0|[1-9][0-9]{0,19})\.[0-9]{0,19}[1-9])$"
_PARTS = r"^-?([0-9]*)\.?([0-9]*)(?:[eE]([-+]?[0-9]+))?$"
#: Zeros that a number is written out with, at most; beyond them it gets an exponent.
ZEROS = 30


def plain_number(text: Column) -> Column:
    """One spelling for all JSON numbers of the same value: ``1.0``, ``1`` and ``10e-1`` all give ``1``."""
    whole, fraction, power = (F.regexp_extract(text, _PARTS, k) for k in (1, 2, 3))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    power = F.coalesce(power.try_cast("decimal(38,0)"), F.lit(0)) - F.length(fraction) + F.length(digits) - F.length(kept)
    power_int = power.try_cast("int")
    small = F.concat(F.repeat(F.lit("0"), F.greatest(F.lit(0), 1 - power_int - F.length(kept))), kept)
    spelled = (
        F.when(power.between(0, ZEROS), F.concat(kept, F.repeat(F.lit("0"), power_int)))
        .when(power.between(-ZEROS, -1), F.concat(F.left(small, F.length(small) + power_int), F.lit("."), F.right(small, -power_int)))
        .otherwise(F.concat(kept, F.lit("e"), power.cast("string")))
    )
    return F.when(text.rlike(_PLAIN), text).when(kept == "", "0").otherwise(F.concat(F.when(text.startswith("-"), "-").otherwise(""), spelled))


def exact_fields(text: Column) -> Column:
    """Top-level fields of a JSON object, each as a Variant with exact numbers; null for any other text.

    A repeated field has its last value. A field that is JSON null is a Variant null.
    """
    allow_repeated_fields()
    number = lambda token: token.rlike("^-?[0-9]")
    exact = lambda token: F.when(number(token), F.concat(F.lit(f'"{_NUMBER}'), plain_number(token), F.lit('"'))).otherwise(token)
    marked = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(1)), exact), "")
    value = F.try_parse_json(marked)
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.from_json(F.to_json(value), "map<string,variant>"))


def json_text(value: Column) -> Column:
    """A value of ``exact_fields`` as JSON text. Equal values have equal texts."""
    return F.regexp_replace(F.to_json(value), f'"{_NUMBER}([^"]*)"', "$1")


def _fits_one(value: Column, kind: Column) -> Column:
    text = F.try_variant_get(value, "$", "string")
    is_text, number = F.schema_of_variant(value) == "STRING", F.when(text.startswith(_NUMBER), F.substring(text, 2, 1 << 30))
    small = number.rlike("^-?[0-9]{1,10}$") & number.try_cast("bigint").between(-(2**31), 2**31 - 1)
    fits = (
        F.when(kind == "String", is_text & number.isNull())
        .when(kind == "Int", small)
        .when(kind == "Float", number.isNotNull())
        .when(kind == "Boolean", F.schema_of_variant(value) == "BOOLEAN")
    )
    return F.coalesce(fits, F.lit(False))


def fits_type(value: Column, kind: Column) -> Column:
    """Whether a value of ``exact_fields`` fits a served type such as ``Int``, ``String!`` or ``[Float]``.

    The type may be a column. ``Int`` takes whole numbers of 32 bits, ``Float`` any finite number,
    an array type arrays whose elements fit or are null.
    """
    kind = F.rtrim(kind, F.lit("!"))
    members = F.try_variant_get(value, "$", "array<variant>")
    inner = F.btrim(kind, F.lit("[]"))
    all_fit = F.forall(members, lambda member: member.isNull() | F.is_variant_null(member) | _fits_one(member, inner))
    return F.when(kind.startswith("["), F.coalesce(all_fit, F.lit(False))).otherwise(_fits_one(value, kind))
