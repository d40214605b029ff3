"""Tests for resolving missing entity codes and transitively grouping codes by shared name."""

import itertools
import re
import unicodedata

from panelspark.operators import identity
from tests.brute_force import trim
from tests.compare import assert_rows
from tests.test_estimates import load_detail_facts


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", trim(name).lower())
    return "".join(itertools.filterfalse(unicodedata.combining, decomposed))


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def resolve_entity(name: str, lookup: list[tuple[str, str]]) -> tuple:
    if re.match("[0-9]{6}", name):
        return "label", name[:6], None
    exact_codes = [
        code
        for code, ref_name in lookup
        if normalize_name(ref_name) == normalize_name(name)
    ]
    codes = exact_codes or [
        code
        for code, ref_name in lookup
        if is_one_edit_apart(normalize_name(ref_name), normalize_name(name))
    ]
    if len(codes) == 1:
        return "equal" if exact_codes else "near", codes[0], 1
    return "ambiguous" if codes else "unmatched", None, len(codes)


def test_fuzzy_matching_agrees_with_brute_force_on_all_short_names(spark):
    sizes = range(1, 6)
    names = [
        "".join(chars)
        for size in sizes
        for chars in itertools.product("ab𝒜", repeat=size)
    ]
    lookup = [
        (str(code), name) for code, name in enumerate([*names[::11], "", "Á", "BÁB "])
    ]
    facts = spark.createDataFrame(
        [(name, None) for name in [*names, "\u0301"]],
        "entity_name string, entity_code string",
    )
    lookup_df = spark.createDataFrame(lookup, "entity_code string, entity_name string")
    expected = [(name, 1, *resolve_entity(name, lookup)) for name in [*names, "\u0301"]]
    assert_rows(identity.resolve_missing_codes(facts, lookup_df), expected)


def test_matches_very_long_names_without_truncation(spark):
    name = "".join(map(str, range(20_000))).replace("0", "x")
    schema = "entity_name string, entity_code string"
    facts = spark.createDataFrame([(name[:-1], None), (name[:-2], None)], schema)
    actual = identity.resolve_missing_codes(
        facts, spark.createDataFrame([(name, "1")], schema)
    )
    assert_rows(
        actual.select("method", "entity_code"), [("near", "1"), ("unmatched", None)]
    )


def test_long_chain_and_hot_key_each_form_one_connected_component(spark):
    chain_codes = [f"c{i * 37 % 200:03d}" for i in range(200)]
    hot_key_codes = [f"s{i:03d}" for i in range(500)]
    rows = [
        (code, f"Link {i + offset}")
        for i, code in enumerate(chain_codes)
        for offset in (0, 1)
    ]
    rows += [(code, " SHARED") for code in hot_key_codes] + [
        ("x", None),
        ("y", " "),
        ("z", " "),
    ]
    facts = spark.createDataFrame(rows, "entity_code string, entity_name string")
    groups = [chain_codes, hot_key_codes, ["x"], ["y"], ["z"]]
    expected = [(code, min(group), len(group)) for group in groups for code in group]
    assert_rows(identity.build_identity_groups(facts), expected)
