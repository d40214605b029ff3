"""Entity resolution for shared, changed or missing names and codes."""

from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from panelspark.functions.labels import label_code
from panelspark.functions.numbers import percent
from panelspark.functions.periods import month_key
from panelspark.functions.text import fold_name, non_blank, trim
from panelspark.operators.components import find_connected_components
from panelspark.operators.facts import MONTH_KEYS, sum_by
from panelspark.operators.scaling import evaluate_once, with_group_totals
from panelspark.sources.workspace import materialize

_HASH_BASE, _HASH_PRIME = 1_000_000_007, 2**61 - 1


def _with_trimmed_names(grouped: DataFrame) -> DataFrame:
    """Trim names and drop blank ones. Call after aggregating, as many facts share a spelling."""
    trimmed = evaluate_once(grouped, trimmed=trim(col("entity_name"))).filter(
        "trimmed != ''"
    )
    return trimmed.drop("entity_name").withColumnRenamed("trimmed", "entity_name")


def find_homonym_entities(facts: DataFrame) -> DataFrame:
    """For names shared by several codes, return each code's quantity and share of the name total."""
    spellings = _with_trimmed_names(sum_by(facts, "entity_name", "entity_code"))
    keys = ["entity_name", "entity_code"]
    sums = materialize(spellings.groupBy(*keys).agg(F.sum("qty").alias("qty")))
    names = with_group_totals(
        sums, ["entity_name"], "entity_code", codes=lit(1), name_qty="qty"
    )
    share = percent(col("qty"), col("name_qty")).alias("pct")
    return names.filter(col("codes") > 1).select(
        *keys, "codes", "qty", "name_qty", share
    )


def build_name_history(facts: DataFrame) -> DataFrame:
    """Return one row per run of months in which a code's most frequent name was unchanged."""
    spellings = facts.groupBy("entity_code", *MONTH_KEYS, "entity_name").agg(
        count("*").alias("rows")
    )
    month = month_key(col("ref_year"), col("ref_month")).alias("month")
    name_groups = _with_trimmed_names(spellings).groupBy(
        "entity_code", month, "entity_name"
    )
    most_frequent_name = F.min(struct(-col("rows"), "entity_name"))["entity_name"]
    monthly = (
        name_groups.agg(F.sum("rows").alias("rows"))
        .groupBy("entity_code", "month")
        .agg(most_frequent_name.alias("entity_name"))
    )
    entity_window = Window.partitionBy("entity_code")
    is_renamed = ~col("entity_name").eqNullSafe(
        lag("entity_name").over(entity_window.orderBy("month"))
    )
    version = count_if("renamed").over(entity_window.orderBy("month")).cast("int")
    runs = (
        monthly.withColumn("renamed", is_renamed)
        .withColumn("version_no", version)
        .groupBy("entity_code", "version_no", "entity_name")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    )
    return runs.withColumn(
        "is_current", col("version_no") == F.max("version_no").over(entity_window)
    )


def _deletion_keys(name: Column) -> Column:
    """Compute polynomial hashes of a name and its single-character deletions in linear time."""

    def compute_keys(text: str) -> list[int]:
        prefix_hashes = [0]
        for char in text:
            prefix_hashes.append(
                (prefix_hashes[-1] * _HASH_BASE + ord(char) + 1) % _HASH_PRIME
            )
        full_hash, weight = prefix_hashes[-1], 1
        keys = {full_hash}
        for prefix_hash, previous_hash in pairwise(reversed(prefix_hashes)):
            keys.add((full_hash + (previous_hash - prefix_hash) * weight) % _HASH_PRIME)
            weight = weight * _HASH_BASE % _HASH_PRIME
        return list(keys)

    @arrow_udf("array<bigint>")
    def compute_deletion_keys(names: pa.Array) -> pa.Array:
        return pa.array(
            [compute_keys(text or "") for text in names.to_pylist()],
            pa.list_(pa.int64()),
        )

    return compute_deletion_keys(name)


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two strings have an edit distance of exactly 1.

    Spark's ``levenshtein`` is quadratic in the string length, even with a threshold.
    """

    def is_single_edit(first: str, second: str) -> bool:
        short, long = sorted((first, second), key=len)
        prefix_len = len(commonprefix([short, long]))
        return (
            short != long
            and short[prefix_len + (len(short) == len(long)) :]
            == long[prefix_len + 1 :]
        )

    @arrow_udf("boolean")
    def is_one_edit_apart(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(is_single_edit, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.bool_(),
        )

    return is_one_edit_apart(left, right)


def _find_fuzzy_matches(unmatched: DataFrame, lookup: DataFrame) -> DataFrame:
    """Match each unmatched name to the lookup entries at edit distance 1.

    Two names one edit apart always share a deletion key, and names that share one are at most two
    edits apart. An equi-join on the keys therefore finds every match with few false positives.
    """
    # Each name explodes to one key per character, so shuffle its hash instead of its text.
    unmatched = unmatched.withColumn("wanted_id", xxhash64("folded"))
    hashed_lookup = lookup.withColumn("known_id", xxhash64("folded"))
    keys = explode(_deletion_keys(col("folded"))).alias("key")
    return (
        unmatched.select("wanted_id", keys)
        .join(hashed_lookup.select("known_id", keys), "key")
        .select("wanted_id", "known_id")
        .distinct()
        .join(unmatched, "wanted_id")
        .join(hashed_lookup.withColumnRenamed("folded", "known"), "known_id")
        .filter(_is_one_edit_apart(col("folded"), col("known")))
        .groupBy("folded")
        .agg(F.sum("matches").alias("matches"), F.min("code").alias("code"))
    )


def resolve_missing_codes(facts: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Resolve a code for each name stored without one and report the match ``method``.

    If the name is a full ``label``, the code is parsed from it. Otherwise it comes from the single
    municipality whose normalized name is an exact match (``equal``) or, failing that, a fuzzy match
    (``near``). A name with several candidates is ``ambiguous``; one with none is ``unmatched``.
    """
    name = col("entity_name")
    names = materialize(
        facts.filter(isnull("entity_code") & non_blank(name))
        .groupBy(name)
        .agg(count("*").alias("fact_rows"))
        .withColumn("folded", fold_name(when(label_code(name).isNull(), name)))
    )
    lookup = materialize(
        municipalities.withColumn("folded", fold_name(name))
        .groupBy("folded")
        .agg(count("*").alias("matches"), F.min("entity_code").alias("code"))
    )
    unmatched = (
        names.select("folded").dropna().distinct().join(lookup, "folded", "left_anti")
    )
    candidates = lookup.withColumn("match", lit("equal")).unionByName(
        _find_fuzzy_matches(unmatched, lookup).withColumn("match", lit("near"))
    )
    is_label = isnull("folded")
    match_count = coalesce("matches", lit(0))
    method = (
        when(is_label, "label")
        .when(match_count == 0, "unmatched")
        .when(match_count > 1, "ambiguous")
        .otherwise(col("match"))
    )
    return names.join(candidates, "folded", "left").select(
        name,
        "fact_rows",
        method.alias("method"),
        when(is_label, label_code(name))
        .when(match_count == 1, col("code"))
        .alias("entity_code"),
        when(~is_label, match_count).alias("candidates"),
    )


def build_identity_groups(facts: DataFrame) -> DataFrame:
    """Group entity codes that are transitively linked by shared names."""
    spellings = facts.select("entity_code", "entity_name").distinct()
    name = lower(trim(col("entity_name"))).alias("name")
    names = materialize(spellings.select("entity_code", name))
    # Link each name's codes to their minimum to connect them without generating all pairs.
    non_blank_names = names.filter("name != ''")
    linked = with_group_totals(
        non_blank_names, ["name"], "entity_code", F.min, root="entity_code"
    )
    edges = linked.filter("entity_code != root").select(
        col("entity_code").alias("node"), "root"
    )
    self_loops = names.select(
        col("entity_code").alias("node"), col("entity_code").alias("root")
    )
    groups = (
        find_connected_components(edges.distinct())
        .unionByName(self_loops)
        .groupBy(col("node").alias("entity_code"))
        .agg(F.min("root").alias("group_code"))
    )
    groups_with_size = with_group_totals(
        groups, ["group_code"], "entity_code", group_size=lit(1)
    )
    return groups_with_size.select("entity_code", "group_code", "group_size")
