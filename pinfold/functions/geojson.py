"""Parse a column of whole GeoJSON documents into arrays of features.

Nearly all documents are parsed in one typed pass. That pass fails on a schema mismatch or at the
JSON parser's limits on keys, values and nesting. A fallback rewrites such documents so the parser
accepts them, so only text that is invalid JSON or has no features counts as malformed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from pinfold.functions.binding import let
from pinfold.functions.text import strip_bom

# The feature fields that describe a place.
_FEATURE_SCHEMA_TEMPLATE = """struct<
    {mark}geometry: struct<{mark}coordinates: {value}>,
    {mark}properties: struct<
        {mark}google_maps_url: {value}, {mark}location: struct<{mark}name: {value}>>>"""
_NUMBER_ARRAY_TYPE = r"\AARRAY<(?:VOID|BIGINT|DOUBLE|DECIMAL)"
_NUMBER_ARRAY_TEXT = r'\A\[(?:[-+0-9.eE,\s]++|null|"-?Infinity")*+\]\z'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

# Prepended to every key and string, to distinguish JSON strings from other values read as text.
_KEY_PREFIX = "_"
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_STRING_REST = r'(?:[^"\\]++|\\.?)*+"?'
# Keys are truncated to 100 characters; every key we read is far shorter.
_KEY_OR_STRING = (
    rf'"(?:({_CHARACTER}{{0,100}}+){_CHARACTER}*+(")(?=\s*+:)|({_STRING_REST}))'
)
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_REST})++'
# Far deeper than any value we read.
_MAX_NESTING_DEPTH = 500


def parse_geojson_features(text: Column) -> Column:
    """Extract ``url``, ``name`` and ``point`` from each element of ``features``; null if malformed.

    Elements may have any structure. A URL or name that is not a string becomes null, as do
    coordinates that are not an array of numbers and nulls.
    """
    return let(
        strip_bom(text),
        lambda json: coalesce(
            _parse_features_as_variants(json), _parse_features_as_strings(json)
        ),
    )


def _parse_features_as_variants(json: Column) -> Column:
    """Parse feature values as variants, which preserves their JSON types."""

    def to_string(value: Column) -> Column:
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    def to_doubles(value: Column) -> Column:
        is_numeric = schema_of_variant(value).rlike(_NUMBER_ARRAY_TYPE)
        return when(is_numeric, value.cast("array<double>"))

    feature_schema = _FEATURE_SCHEMA_TEMPLATE.format(mark="", value="variant")
    features = _parse_complete_json(
        json, f"features: array<{feature_schema}>", _STRICT_JSON_OPTIONS
    )["features"]
    return transform(
        features,
        lambda feature: _extract_feature_fields(feature, "", to_string, to_doubles),
    )


def _parse_features_as_strings(json: Column) -> Column:
    """Parse each feature separately, reading its values as strings."""

    def to_string(value: Column) -> Column:
        return when(
            value.startswith(_KEY_PREFIX), substr(value, lit(len(_KEY_PREFIX) + 1))
        )

    def to_doubles(value: Column) -> Column:
        numeric_json = when(value.rlike(_NUMBER_ARRAY_TEXT), value)
        return from_json(numeric_json, "array<double>", _UNLIMITED_JSON_OPTIONS)

    def split_features(prefixed_json: Column) -> Column:
        key = f"{_KEY_PREFIX}features"
        options = {**_STRICT_JSON_OPTIONS, **_UNLIMITED_JSON_OPTIONS}
        is_valid_json = _parse_complete_json(
            prefixed_json, "unused: int", options
        ).isNotNull()
        candidates = [
            prefixed_json,
            when(is_valid_json, _truncate_deep_nesting(prefixed_json)),
        ]
        return coalesce(
            *[
                _parse_complete_json(candidate, f"{key}: array<string>", options)[key]
                for candidate in candidates
            ]
        )

    feature_schema = _FEATURE_SCHEMA_TEMPLATE.format(mark=_KEY_PREFIX, value="string")
    raw_features = let(
        regexp_replace(json, _KEY_OR_STRING, f'"{_KEY_PREFIX}$1$2$3'), split_features
    )
    features = transform(
        raw_features,
        lambda element: from_json(element, feature_schema, _UNLIMITED_JSON_OPTIONS),
    )
    return transform(
        features,
        lambda feature: _extract_feature_fields(
            feature, _KEY_PREFIX, to_string, to_doubles
        ),
    )


def _extract_feature_fields(
    feature: Column, prefix: str, to_string: Callable, to_doubles: Callable
) -> Column:
    properties = feature[f"{prefix}properties"]
    return struct(
        to_string(properties[f"{prefix}google_maps_url"]).alias("url"),
        to_string(properties[f"{prefix}location"][f"{prefix}name"]).alias("name"),
        to_doubles(feature[f"{prefix}geometry"][f"{prefix}coordinates"]).alias("point"),
    )


def _parse_complete_json(
    json: Column, field_ddl: str, options: dict[str, str]
) -> Column:
    """Parse a JSON object into a struct with ``field_ddl``; null unless it spans the whole input.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped
    between two sentinel objects. They contain the input's own hash, so the input cannot spoof them.
    """

    def parse_with_sentinels(text: Column) -> Column:
        digest = xxhash64(text).cast("string")
        parts = [
            '{"three": [{"seal": ',
            digest,
            "},",
            text,
            ', {"seal": ',
            digest,
            "}]}",
        ]
        wrapped = concat(*map(lit, parts))
        schema = f"three array<struct<seal: string, {field_ddl}>>, unparsed string"

        def validate_and_unwrap(parsed: Column) -> Column:
            values = parsed["three"]
            first_matches, last_matches = (
                get(values, i)["seal"] == digest for i in (0, 2)
            )
            is_complete = (
                parsed["unparsed"].isNull()
                & (size(values) == 3)
                & first_matches
                & last_matches
            )
            return when(is_complete, values[1])

        return let(from_json(wrapped, schema, options), validate_and_unwrap)

    return let(json, parse_with_sentinels)


def _truncate_deep_nesting(json: Column) -> Column:
    """Empty each array or object nested deeper than ``_MAX_NESTING_DEPTH``. Expects valid JSON."""

    def build_state(position: Column, depth: Column, boundaries: Column) -> Column:
        return struct(
            position.alias("position"), depth.alias("depth"), boundaries.alias("cuts")
        )

    def update_state(acc: Column, token: Column) -> Column:
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        position = acc["position"] + 1
        boundaries = acc["cuts"]
        depth = acc["depth"] + is_opening.cast("int") - is_closing.cast("int")
        crosses_limit = acc["depth"] + depth == 2 * _MAX_NESTING_DEPTH + 1
        new_boundaries = array_append(boundaries, position - is_closing.cast("int"))
        return build_state(
            position, depth, when(crosses_limit, new_boundaries).otherwise(boundaries)
        )

    def truncate(tokens: Column) -> Column:
        def join_segments(final_state: Column) -> Column:
            def render_segment(start: Column, index: Column) -> Column:
                stop = coalesce(
                    get(final_state["cuts"], index + 1), final_state["position"]
                )
                segment = array_join(F.slice(tokens, start + 1, stop - start), "")
                return when(index % 2 == 0, segment)

            return array_join(transform(final_state["cuts"], render_segment), "")

        return aggregate(
            tokens,
            build_state(lit(0), lit(0), array(lit(0))),
            update_state,
            join_segments,
        )

    return let(regexp_extract_all(json, lit(_BRACKET_OR_CONTENT), 0), truncate)
