"""Edge-case tests for column functions."""

import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, explode, lit, struct

from pinfold.functions import geo, identifiers, lists, text, times
from pinfold.functions.documents import csv_rows
from pinfold.operators.converters import geojson_records
from tests import brute_force
from tests.exports import feature, geojson
from tests.helpers import NAN


def assert_maps(spark, func, cases: dict, data_type: str = "string") -> None:
    inputs = array(*[lit(value).cast(data_type) for value in cases])
    df = spark.range(1).select(explode(inputs).alias("value"))
    assert [row[0] for row in df.select(func(col("value"))).collect()] == [
        *cases.values()
    ]


def test_cid_from_query_url_returns_text_between_first_two_equals_signs(spark):
    cases = {
        "http://maps.example.com/?cid=16000000000000000001": "16000000000000000001",
        "https://maps.example.com/?cid=12&hl=en": "12&hl",
        "https://maps.example.com/?cid=": "",
        "https://maps.example.com/?hl=en&cid=12": None,
        None: None,
    }
    assert_maps(spark, identifiers.cid_from_query_url, cases)


def test_cid_from_hex_url_returns_unsigned_decimal_of_any_length(spark):
    cases = {
        "x/0x1:0x0ff": "255",
        "0x1:0x0": "0",
        "0x0:0x" + "f" * 16: str(2**64 - 1),
        "0x0:0x1" + "0" * 16: str(2**64),
        "0x0:0x" + "e" * 100: str(int("e" * 100, 16)),
        "0x1:0xFF": None,
        "0x1:0xff\n": None,
        "0x1:0xff?hl=en": None,
        None: None,
    }
    assert_maps(spark, identifiers.cid_from_hex_url, cases)


def test_malformed_cids_are_repaired_from_leading_digits(spark):
    cases = {"12&hl": "12", "007": "7", "000x": "0", " 1": None, "": None, "١٢": None}
    assert_maps(spark, identifiers.repaired_cid, cases)


def test_export_time_parses_only_first_timestamp_and_rejects_invalid_values(spark):
    cases = {
        "takeout-20250101T000001Z-001.zip": 1_735_689_601_000,
        "a/takeout-20240229T000000Z/takeout-20250101T000001Z.zip": 1_709_164_800_000,
        "takeout-20250229T000000Z/takeout-20250101T000001Z.zip": None,
        "takeout-20250101T240000Z.zip": None,
        "takeout-20250101T000060Z.zip": None,
        "Takeout-20250101T000001Z.zip": None,
    }
    assert_maps(spark, times.export_time, cases)


def test_epoch_millis_convert_to_utc_dates(spark):
    cases = {
        -1: date(1969, 12, 31),
        86_399_999: date(1970, 1, 1),
        86_400_000: date(1970, 1, 2),
    }
    assert_maps(spark, times.utc_date, cases, "long")


def test_list_type_matches_titles_in_order(spark):
    cases = {
        "Want to go/Saved Places.csv": "saved",
        "Want to go": "wishlist",
        "saved places": None,
    }
    assert_maps(spark, lists.list_type, cases)


def test_unknown_list_types_have_lowest_priority(spark):
    cases = {"favourite": 1, "wishlist": 2, "saved": 3, "Saved": 4, "visited": 4}
    assert_maps(spark, lists.list_priority, cases)


def test_display_name_truncates_by_code_point(spark):
    assert_maps(
        spark,
        text.display_name,
        {None: "n/a", "": "n/a", " ": " ", "🌿" * 31: "🌿" * 30},
    )


def test_name_normalization_preserves_accents(spark):
    assert_maps(spark, text.fold_name, {"\t CAFÉ \r\n Ωμ ": "café ωμ", "Café": "café"})


def test_csv_parser_preserves_bare_carriage_return(spark):
    assert_maps(
        spark, lambda csv: csv_rows(csv, {"a": "A"})["a"], {"A\r\nx\ry\r\n": ["x\ry"]}
    )


def test_coordinate_presence_nonzero_and_validity_checks(spark):
    cases = [
        (1.0, 180.0, [True, True, True]),
        (1.0, 181.0, [True, True, False]),
        (-0.0, 2.0, [True, False, False]),
        (NAN, 2.0, [False, False, False]),
        (1.0, None, [False, False, False]),
    ]
    df = spark.createDataFrame(
        cases, "latitude double, longitude double, wanted array<boolean>"
    )
    checks = array(
        geo.has_coordinates(),
        geo.has_nonzero_coordinates(),
        geo.has_valid_coordinates(),
    )
    assert all(
        actual == expected for actual, expected in df.select(checks, "wanted").collect()
    )


def test_distance_across_antimeridian(spark):
    def make_equator_point(longitude: float):
        return struct(lit(0.0).alias("latitude"), lit(longitude).alias("longitude"))

    distances = [
        geo.distance_m(make_equator_point(179.5), make_equator_point(lon))
        for lon in (-179.5, -0.5)
    ]
    one_degree, antipode = spark.range(1).select(distances).first()
    assert (one_degree, antipode) == pytest.approx((111_194.93, 20_015_086.8))


def parsed(spark, parser, documents: list[str]) -> list:
    df = spark.createDataFrame(pa.table({"text": documents}))
    return (
        df.select(parser(col("text")).alias("parsed")).toArrow()["parsed"].to_pylist()
    )


def test_csv_parser_matches_standard_library_on_fuzzed_input(spark):
    rng = random.Random(0)
    tokens = ["A", "B", ",", ",", '"', '"', '""', "\n", "\r\n", " ", "\\", "🌿"]
    documents = [
        rng.choice(["", "A,B\n", 'B,"A",C\r\n'])
        + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    expected = [
        rows and [{"a": row.get("A"), "b": row.get("B")} for row in rows]
        for rows in map(brute_force.csv_table, documents)
    ]
    assert (
        parsed(spark, lambda csv: csv_rows(csv, {"a": "A", "b": "B"}), documents)
        == expected
    )


def test_geojson_parser_matches_standard_library_on_fuzzed_input(spark):
    rng = random.Random(0)
    valid_document = geojson(feature(1, "A"), None, feature(22, None, [3, None]))
    # Simulate corruption by replacing a few characters with a random token.
    tokens = ["", "", *'{}[]",: 0-.e', "null", "true", "[]", "{}", '"x"']
    documents = [
        valid_document[:start]
        + rng.choice(tokens)
        + valid_document[start + rng.randrange(5) :]
        for start in rng.choices(range(len(valid_document) + 1), k=5000)
    ]
    for document, records in zip(documents, parsed(spark, geojson_records, documents)):
        expected = brute_force.geojson_list(document)
        assert (records and len(records)) == (expected and len(expected)), document
        actual = [
            brute_force.Record(n, **record) for n, record in enumerate(records or [], 1)
        ]
        assert brute_force.accepted(actual) == brute_force.accepted(expected), document


def test_geojson_exceeding_parser_limits_preserves_places(spark):
    def make_document(element: str) -> str:
        return geojson("ELEMENT", feature(7)).replace('"ELEMENT"', element)

    nested = '[{"a":' * 10_000 + '"]"' + "}]" * 10_000
    long_key = f'{{"{"k" * 60_000}": 1}}'
    valid = [
        make_document(element)
        for element in ("9" * 1200, "[" * 1100 + "]" * 1100, nested, long_key)
    ]
    valid.append(
        make_document(f'{{"geometry": {{"coordinates": {nested}}}, "other": {nested}}}')
    )
    valid.append(geojson(None, feature(7, "n" * 21_000_000)))
    # Inject syntax errors into the sections that are dropped during parsing.
    malformed = [
        make_document(nested.replace('"]"', "tru")),
        make_document(long_key.replace('k"', '\\x"')),
    ]
    cids = parsed(spark, lambda text: geojson_records(text)["cid"], valid + malformed)
    assert cids == [[None, "7"]] * len(valid) + [None] * len(malformed)
