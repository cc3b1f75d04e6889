"""Parse feed messages. Every operator here supports both streaming and batch DataFrames."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from quoteloom.functions.columns import prevent_inlining, alias_columns
from quoteloom.functions.numbers import parse_number
from quoteloom.functions.times import parse_iso_time
from quoteloom.schemas import BOOLEAN, MESSAGE, TEXT, record

PRICE_EVENT = "price.snapshot"
PAYLOAD_NUMBERS = ("price", "pct_change", "volume")

# A tick's source names the collector library that produced it, which determines its asset class.
SOURCE_PREFIXES = {"vnstock": "stock", "ccxt": "crypto"}
UNKNOWN_ASSET_CLASS = "unknown"

# Payload values are read as strings so that one non-numeric value does not invalidate the others.
ENVELOPE = record(
    event_type=TEXT,
    symbol=TEXT,
    source=TEXT,
    timestamp=TEXT,
    payload=MapType(TEXT, TEXT),
)

# Random key used to wrap messages for parsing; producers cannot guess it.
_SENTINEL_KEY = f"seal{uuid4().hex}"
_WRAPPER_SCHEMA = record(
    **{_SENTINEL_KEY: ArrayType(record(ENVELOPE, **{_SENTINEL_KEY: BOOLEAN}))},
    suspect=TEXT,
)
# Prepended to every JSON string, including keys, to distinguish strings from other types.
_STRING_MARKER = "_"
_JSON_STRING = r'"((?:[^"\\\x00-\x1f]++|\\.)*+")'
# Expected prefix of each field's value once strings are marked.
_FIELD_PREFIXES = {
    "symbol": _STRING_MARKER,
    "source": _STRING_MARKER,
    "timestamp": _STRING_MARKER,
    "payload": "{",
}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}
_NON_STRING_JSON_PATTERN = r'^([\[{"]|(-?[0-9][0-9.eE+-]*|true|false)\z)'

# The typical collector format: strings without escapes, a symbol, and plain numbers in the payload.
_NUMBER_ENTRY = r'"\w{1,64}+": ?(?:-?(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?|null)'
_TEXT_ENTRY = r'"(?:event_type|symbol|source|timestamp)": ?"[^"\\\x00-\x1f]{0,256}+"'
_ENTRY = rf'(?:{_TEXT_ENTRY}|"payload": ?\{{{_NUMBER_ENTRY}(?:, ?{_NUMBER_ENTRY}){{0,16}}+\}})'
_FAST_PATH_TICK_PATTERN = (
    rf'\A(?=.*?"symbol": ?")\{{{_ENTRY}(?:, ?{_ENTRY}){{0,8}}+\}}\z'
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into typed columns without dropping rows or raising on bad input.

    ``kind`` is ``tick``, ``no_symbol``, ``other_event`` or ``unreadable``. Only ticks have a
    ``symbol``, a ``payload`` and numeric ``price``, ``pct_change`` and ``volume``; their other
    columns are ``source``, ``asset_class``, ``timestamp`` (unparsed) and ``event_time``. For
    duplicate JSON keys, the last value is used.
    """
    is_object = F.col("body").isNotNull()
    is_quote = F.col("body.event_type") == PRICE_EVENT
    is_tick = F.col("symbol").isNotNull()
    kind = (
        F.when(is_tick, "tick")
        .when(is_quote, "no_symbol")
        .when(is_object, "other_event")
    )
    string_cols = {
        "symbol": F.when(is_quote, F.col("body.symbol")),
        "source": F.coalesce("body.source", F.lit("")),
        "timestamp": F.col("body.timestamp"),
    }
    derived_cols = {
        "kind": kind.otherwise("unreadable"),
        "asset_class": asset_class_of(F.col("source")),
        "event_time": parse_iso_time("body.timestamp"),
        "payload": F.when(is_tick, _deduplicate_map_keys(F.col("body.payload"))),
    }
    numeric_cols = {
        name: parse_number(F.col("payload")[name]) for name in PAYLOAD_NUMBERS
    }
    parsed = (
        _with_body(messages)
        .withColumns(string_cols)
        .withColumns(derived_cols)
        .withColumns(numeric_cols)
    )
    return parsed.drop("body")


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Parse messages and keep the price snapshots that have a symbol."""
    return parse_messages(messages).filter("symbol IS NOT NULL").drop("kind")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, with a rejection ``reason``.

    Messages that match the fast-path pattern are valid and are skipped without parsing, so this
    adds little overhead to a job that parses the same feed.
    """
    candidates = messages.filter(
        ~F.col("value").rlike(_FAST_PATH_TICK_PATTERN).eqNullSafe(True)
    )
    kind = F.col("kind")
    reason = (
        F.when(F.coalesce("value", F.lit("")) == "", "empty")
        .when(kind == "unreadable", "malformed")
        .when(kind == "no_symbol", "no_symbol")
        .when(
            F.col("payload")["price"].isNotNull() & F.col("price").isNull(), "bad_price"
        )
    )
    # Filter via explode: predicate pushdown would duplicate every expression the reason depends on.
    non_null_reason = F.explode(
        F.when(F.col("reason").isNotNull(), F.array("reason"))
    ).alias("reason")
    return (
        parse_messages(candidates)
        .withColumn("reason", reason)
        .select(*MESSAGE.names, non_null_reason)
    )


def asset_class_of(source: Column) -> Column:
    """Derive the asset class from a tick's source prefix."""
    cases = (
        F.when(source.startswith(prefix), name)
        for prefix, name in SOURCE_PREFIXES.items()
    )
    return F.coalesce(*cases, F.lit(UNKNOWN_ASSET_CLASS))


def _with_body(messages: DataFrame) -> DataFrame:
    """Add ``body``: the :data:`ENVELOPE` if the message is exactly one JSON object, else null.

    Spark's JSON parser ignores trailing content, so the message is wrapped in an array that ends
    with a sentinel. The sentinel is the second element only if the message is exactly one value,
    and a message cannot forge it or reopen the array without knowing the sentinel key.

    The parser also continues after errors and coerces any value to a string. The few messages with
    an error or a possibly coerced string are therefore parsed again to validate them.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        "value",
        F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )
    elements = F.col("frame")[_SENTINEL_KEY]
    corrupt_record = F.col("frame.suspect")
    body = F.col("body")
    is_single_object = F.get(elements, 1)[_SENTINEL_KEY] & (
        corrupt_record.isNull() | _is_json_object(corrupt_record)
    )
    coercion_checks = (
        body[name].rlike(_NON_STRING_JSON_PATTERN)
        for name in ("symbol", "source", "timestamp")
    )
    marked_json = F.when(
        F.greatest(corrupt_record.isNotNull(), *coercion_checks),
        F.regexp_replace("value", _JSON_STRING, f'"{_STRING_MARKER}$1'),
    )
    marked_keys = [_STRING_MARKER + name for name in _FIELD_PREFIXES]
    validated_fields = {
        name: F.when(
            F.coalesce(F.col(marked_key).startswith(prefix), F.lit(True)), body[name]
        )
        for marked_key, (name, prefix) in zip(marked_keys, _FIELD_PREFIXES.items())
    }
    return (
        messages.withColumn(
            "frame",
            prevent_inlining(F.from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON)),
        )
        .withColumn(
            "body", prevent_inlining(F.when(is_single_object, F.get(elements, 0)))
        )
        .select("*", F.json_tuple(marked_json, *marked_keys).alias(*marked_keys))
        .withColumn(
            "body",
            F.when(
                body.isNotNull(),
                F.struct("body.event_type", *alias_columns(validated_fields)),
            ),
        )
        .drop("frame", *marked_keys)
    )


def _is_json_object(text: Column) -> Column:
    """Return whether ``text`` is a valid JSON object.

    ``json_object_keys`` accepts single quotes and control characters in strings, so those are
    checked separately.
    """
    has_invalid_strings = F.regexp_replace(text, _JSON_STRING, "").rlike("[\"']")
    return F.json_object_keys(text).isNotNull() & ~has_invalid_strings


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last entry for each map key, since Spark's JSON parser retains duplicates."""
    keys = F.map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(map_col), is_last_occurrence)
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(map_col)
