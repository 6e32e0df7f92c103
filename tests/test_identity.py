"""Canonical forms of values that are easy to confuse."""

import pytest
from pyspark.sql import functions as F

from syncwright.functions.normalize import canonical_json, fingerprint, normalized_columns

LONG = "1234567890" * 4


@pytest.mark.parametrize(("a", "b", "same"), [
    ("100", "1e2", True),
    ("100.0", "1E+2", True),
    ("0.00000012", "1.2e-7", True),
    ("-0.0", "0", True),
    (LONG, LONG + ".0", True),
    (LONG, LONG[:-1] + "1", False),
    ('{"a":1e1,"c":"\\u0001"}', '{"c":"\\u0001", "a":10}', True),
    ('{"a":"1e1"}', '{"a":"10"}', False),
    ('{"a":[1,2]}', '{"a":[2,1]}', False),
    ("{not json 1e1", "{not json 10", False),
])
def test_json_texts_are_equal_by_value(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        canonical_json(F.col("a")), canonical_json(F.col("b"))).first()
    assert (row[0] == row[1]) is same


def test_json_keys_are_sorted_by_code_point(spark):
    text = '{"\U0001F600":1,"￮":2,"a":3}'
    row = spark.createDataFrame([(text,)], "j string").select(canonical_json(F.col("j"))).first()
    assert row[0] == '{"a":3,"￮":2,"\U0001F600":1}'


def test_timestamps_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The first of these times was skipped there by the change to summer time.
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS a, timestamp_ntz'2024-03-10 03:30:00.1' AS b,"
                       " timestamp'2024-03-10 07:30:00Z' AS c")
        assert tuple(df.select(*normalized_columns(df, df.columns)).first()) == (
            "2024-03-10T02:30:00.000000", "2024-03-10T03:30:00.100000", "2024-03-10T07:30:00.000000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_maps_of_any_value_type_have_a_digest(spark):
    df = spark.sql("SELECT map('a', 1L, 'b', CAST(NULL AS BIGINT)) AS m UNION ALL SELECT map('b', CAST(NULL AS BIGINT), 'a', 1L)")
    digests = {r[0] for r in df.select(fingerprint(df, ["m"])).collect()}
    assert len(digests) == 1
