"""Definition configs: JSON object text with allow-listed fields and defaults.

Configs are parsed into a Variant on the JVM, so the JSON type of every field
is known (a numeric ``version`` is not a string, an explicit ``null`` differs
from a missing key) without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted values of the allow-listed config fields.
TYPES = ("athena", "emr")
FREQUENCIES = ("None", "once", "hourly", "daily", "weekly")
STORAGES = ("s3", "dynamo")
DEFAULT_TYPE = "athena"
DEFAULT_FREQUENCY = "None"
DEFAULT_STORAGE = "s3"
PARKED = "PARK"

# Organisation e-mail rule: an address is accepted when it ends with this
# domain (exact case, no trimming); otherwise the default address is used.
ORG_EMAIL_DOMAIN = "@corp.example"
DEFAULT_EMAIL = "insights@corp.example"

_UTF8_BOM = b"\xef\xbb\xbf"


def config_text(config: Column) -> Column:
    """Config bytes as text, null unless they are valid UTF-8 without a BOM."""
    text = config.cast("string")
    has_bom = F.substring(config, 1, 3) == F.lit(bytearray(_UTF8_BOM))
    return F.when(F.call_function("is_valid_utf8", text) & ~has_bom, text)


def allow_repeated_fields() -> None:
    """Let the session's JSON readers keep the last value of a repeated field, nested ones included."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def sealed_array(text: Column) -> tuple[Column, Column]:
    """Array text that holds ``text`` and then an object named after its digest, and that digest.

    Spark's JSON reader stops at the end of the first value and ignores what
    follows. Only if ``text`` is exactly one value does the array have two
    elements, the second of them the named object.
    """
    digest = F.sha2(text.cast("binary"), 256)
    return F.concat(F.lit("["), text, F.lit(',{"'), digest, F.lit('":0}]')), digest


def parse_json_object(text: Column) -> Column:
    """Variant of strict JSON object text; null when the text is not readable.

    Double quotes only; bare NaN and Infinity are accepted as numbers; a value
    that is not an object (a number, an array), or an object followed by other
    text, is not readable.
    """
    allow_repeated_fields()
    sealed, digest = sealed_array(text)
    values = F.from_json(sealed, "array<variant>", {"allowSingleQuotes": "false"})
    whole = (F.size(values) == 2) & (F.to_json(values[1]) == F.concat(F.lit('{"'), digest, F.lit('":0}')))
    v = F.when(whole, values[0])
    return F.when(F.call_function("schema_of_variant", v).startswith("OBJECT"), v)


def field(v: Column, name: str) -> Column:
    """A top-level field as a Variant: SQL null when the key is absent, a
    variant null when the value is JSON null."""
    return F.call_function("try_variant_get", v, F.lit(f'$["{name}"]'), F.lit("variant"))


def has_field(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def field_text(v: Column, name: str) -> Column:
    """Field as text (numbers and booleans as their JSON text); null when
    missing, JSON null, or an object/array."""
    return F.call_function("try_variant_get", v, F.lit(f'$["{name}"]'), F.lit("string"))


def field_is_string(v: Column, name: str) -> Column:
    return F.coalesce(F.call_function("schema_of_variant", field(v, name)) == "STRING", F.lit(False))


def field_string_list(v: Column, name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(f'$["{name}"]'), F.lit("array<string>"))


def normalized_fields(v: Column, org_domain: str = ORG_EMAIL_DOMAIN,
                      default_email: str = DEFAULT_EMAIL) -> dict[str, Column]:
    """Typed config fields with allow-lists and defaults applied."""
    type_raw = field_text(v, "type")
    freq_raw = field_text(v, "frequency")
    storage_raw = field_text(v, "storage")
    email_raw = field_text(v, "email")
    deps = field_string_list(v, "depends_on")
    regen = field_text(v, "regenerate")
    return {
        "run_code": field_text(v, "run_code"),
        "version": field_text(v, "version"),
        "type": F.when(F.lower(type_raw).isin(*TYPES), F.lower(type_raw)).otherwise(F.lit(DEFAULT_TYPE)),
        "frequency": F.when(freq_raw.isin(*FREQUENCIES), freq_raw).otherwise(F.lit(DEFAULT_FREQUENCY)),
        "storage": F.when(storage_raw.isin(*STORAGES), storage_raw).otherwise(F.lit(DEFAULT_STORAGE)),
        "email": F.when(F.coalesce(email_raw.endswith(org_domain), F.lit(False)), email_raw).otherwise(
            F.lit(default_email)
        ),
        "insight_key": field_text(v, "insight_key"),
        "depends_on": F.coalesce(deps, F.array().cast("array<string>")),
        "regenerate_all": F.coalesce((F.lower(regen) == "all") & has_field(v, "depends_on"), F.lit(False)),
    }


def is_active(v: Column) -> Column:
    """Readable config with a ``run_code`` key whose value is not exactly PARK.

    JSON null counts as not parked; a missing key does not run.
    """
    rc = field(v, "run_code")
    rc_text = field_text(v, "run_code")
    return v.isNotNull() & rc.isNotNull() & (rc_text.isNull() | (rc_text != PARKED))
