"""Tests for the edit-distance join against a brute-force reference, and for fuzzy address matching."""

import itertools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from dwellmark.functions.text import normalize_text
from dwellmark.operators.similarity import edit_distance_join
from dwellmark.plans.location.matching import (
    address_similarity_match,
    similar_address_backfill,
)
from dwellmark.sources.tables import create_small_table
from tests.support import assert_rows_equal, read_json_record, make_sale, write_input

TEXT_COLUMNS = {"kind": "string", "label": "string"}


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, previous[j + 1] + 1, previous[j] + (x != y)))
    return row[-1]


def make_similar_texts(seed):
    """Generate rows of randomly edited strings of up to 12 code points, including duplicate, empty and null values."""
    rng = random.Random(seed)
    rows = [("x", None), ("x", ""), (None, "a")]
    for _ in range(70):
        chars = list(
            rng.choice(["", "ab", "aaaaaaaa", "가나다 라마😀바사 ab", "abab abab"])
        )
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "ab 가😀", k=rng.randint(0, 1)
            )
        rows.append((rng.choice(["x", None]), "".join(chars)))
    return rows


@pytest.mark.parametrize("limit, gram_length", [(0, 3), (1, 3), (2, 2)])
def test_edit_distance_join_matches_brute_force(spark, either_plan, limit, gram_length):
    left = make_similar_texts(1)
    right = make_similar_texts(2)
    expected = [
        (kind, a, b, levenshtein(a, b))
        for (kind, a), (other_kind, b) in itertools.product(set(left), set(right))
        if kind == other_kind and None not in (a, b) and levenshtein(a, b) <= limit
    ]
    dfs = [create_small_table(spark, rows, TEXT_COLUMNS) for rows in (left, right)]
    assert_rows_equal(
        edit_distance_join(*dfs, "label", limit, ["kind"], gram_length), expected
    )


def test_common_substrings_do_not_generate_candidate_pairs(spark, monkeypatch):
    rng = random.Random(1)
    names = [
        "".join(chr(0xAC00 + rng.randrange(300)) for _ in range(4)) for _ in range(1000)
    ]
    df = create_small_table(
        spark, [("x", f"서울특별시 강남구 {name}로") for name in names], TEXT_COLUMNS
    )
    # Stub the distance to 0 so the join returns every candidate pair.
    monkeypatch.setattr(F, "levenshtein", lambda *_: F.lit(0))
    assert 1000 <= edit_distance_join(df, df, "label").count() < 1100


def test_normalize_text_applies_nfc_and_collapses_whitespace(spark):
    texts = [
        unicodedata.normalize("NFD", " 강남구　 역삼동\t1 "),
        "ẹ́ ＡÅ",
        "",
        " ",
        "😀",
    ]
    df = create_small_table(
        spark, [(None, text) for text in [*texts, None]], TEXT_COLUMNS
    )
    expected = [
        (" ".join(unicodedata.normalize("NFC", text).split()),) for text in texts
    ]
    assert_rows_equal(df.select(normalize_text("label")), [*expected, (None,)])


def test_fuzzy_address_match_requires_identical_numbers(spark, tmp_path):
    known_addresses = [
        "시 구  가상동 12-3",
        "시 구 가상동 12-3",
        "시 구 나상동 12-3",
        "시 구 가상동 가상로 7",
        "시 구 가상동 12-4",
    ]
    entries = [
        {"entry_id": n, "address": address, "lon": 127.0, "lat": 30.0 * n}
        for n, address in enumerate(known_addresses)
    ]
    decomposed = unicodedata.normalize("NFD", "가상로 7")
    details = [
        ("12-3", decomposed),
        (" 12-3", "가성로 7"),
        ("12-4", "가상로 77"),
        ("123", " "),
        (None, "가성길 7"),
    ]
    sales = [
        make_sale(n, region="시 구 가상동", lot=lot, road=road)
        for n, (lot, road) in enumerate(details)
    ]
    for name, rows in {
        "gazetteer": entries,
        "deals_train": sales,
        "deals_test": sales[:1],
    }.items():
        write_input(tmp_path, name, rows)

    matches_df = address_similarity_match(spark, str(tmp_path), str(tmp_path))
    expected = [
        ("12-3", "exact", 1, 0, 3),
        (" 12-3", "tidied", 0, 0, 3),
        (decomposed, "tidied", 3, 0, 1),
    ]
    expected += [("가성로 7", "similar", 3, 1, 1)]
    expected += [
        (detail, "unmatched", None, None, 0)
        for detail in ("12-4", "가상로 77", "123", "가성길 7")
    ]
    assert_rows_equal(
        matches_df.drop("lon", "lat"),
        [(f"시 구 가상동 {detail}", *rest) for detail, *rest in expected],
    )
    assert read_json_record(tmp_path, "recovered.json") == {
        "exact": 1,
        "tidied": 2,
        "similar": 1,
        "unmatched": 4,
    }


def test_backfill_uses_fuzzy_match_only_when_unambiguous(spark, tmp_path):
    # Synthetic gazetteer and typos. For scale, 0.01 degrees of latitude is more than 1 km.
    lat_by_address = {
        "가상동 1": 37.1,
        "가상동 2": 37.2,
        "가성동 2": 37.3,
        "가상동 가상로 2": 37.201,
        "가상동 가상로 9": 37.9,
    }
    entries = [
        {"entry_id": n, "address": f"시 구 {address}", "lon": 127.0, "lat": lat}
        for n, (address, lat) in enumerate(lat_by_address.items())
    ]
    cases = {
        ("가상동", "1", "가상로 9"): ("exact", "lot", 37.1),
        ("가상동", " 1", None): ("tidied", "lot", 37.1),
        ("가상동", "1호", "가상로  9"): ("tidied", "road", 37.9),
        ("가샹동", "1", None): ("similar", "lot", 37.1),
        ("가샹동", "2", None): ("ambiguous", None, None),
        ("가샹동", "2", "가상로 2"): ("similar", "lot", 37.2),
        ("가샹동", "1", "가상로 9"): ("ambiguous", None, None),
        ("가상동", "11", None): ("unmatched", None, None),
        ("가상동", None, None): ("unmatched", None, None),
    }
    train = [
        make_sale(n, region=f"시 구 {area}", lot=lot, road=road)
        for n, (area, lot, road) in enumerate(cases)
    ]
    test = [
        make_sale(
            n, region="시 구 가샹동", lot="1", road=None, lon=127.0, lat=37.1 + n / 200
        )
        for n in range(3)
    ]
    for name, rows in {
        "gazetteer": entries,
        "deals_train": train,
        "deals_test": test,
    }.items():
        write_input(tmp_path, name, rows)

    backfilled_df = similar_address_backfill(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        backfilled_df.drop("lon"),
        [(0, n, *outcome) for n, outcome in enumerate(cases.values())],
    )
    counts = {
        name: count
        for name, count in read_json_record(tmp_path, "accuracy.json").items()
        if name.startswith("similar")
    }
    assert counts == {"similar_filled": 2, "similar_checked": 3, "similar_right": 2}
