import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.functions.headers import (
    HeaderCollisionError,
    header_map_rows,
    normalize_headers,
    normalize_name,
    normalized_names,
)


@pytest.mark.parametrize("raw, expected", [
    ("Start Time", "start_time"),
    ("Wait (min)", "wait__min_"),
    ("a.b", "a_b"),
    ("Café", "caf_"),
    ("_c17", "_c17"),
    ("PatientLinkID", "patientlinkid"),
    ("Hospital Admits (12m)", "hospital_admits__12m_"),
    ("  x  ", "__x__"),
])
def test_golden_headers(raw, expected):
    assert normalize_name(raw) == expected


@given(st.text())
def test_normalising_is_idempotent(name):
    once = normalize_name(name)
    assert normalize_name(once) == once
    assert all(c.isascii() and (c.isalnum() or c == "_") and not c.isupper() for c in once)


def test_collision_names_both_headers():
    with pytest.raises(HeaderCollisionError, match="'A b'.*'a-b'"):
        normalized_names(["A b", "a-b"])


def test_header_map_flags_collisions():
    rows = header_map_rows(["A b", "a-b", "c"])
    assert [r[3] for r in rows] == [True, True, False]
    assert rows[0] == (0, "A b", "a_b", True)


def test_normalize_headers_renames_in_one_projection(spark):
    df = spark.createDataFrame([(1, 2)], "`Start Time` int, `Wait (min)` int")
    assert normalize_headers(df).columns == ["start_time", "wait__min_"]
