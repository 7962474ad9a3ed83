"""Find all string pairs within Levenshtein distance 2, without a cross join.

Each reference string is split into segments of about two characters. Two edits affect at most two
segments, so a misspelling matches all the others. Both sides emit a signature for each choice of two
segments to omit, and only strings that share a signature are compared. A signature covers all remaining
segments, so a common substring such as an email domain does not make unrelated strings candidates.
Very long strings use a few long segments instead, which bounds the number of signatures.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, levenshtein, pmod, xxhash64

from hourbridge.operators.joins import skew_join
from hourbridge.session import get_target_parallelism
from hourbridge.sources.storage import stage

MAX_EDITS = 2
MIN_PIECES = 8
LONG_TEXT_LENGTH = 128
KNOWN_PER_SLICE = 64


def fuzzy_join(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Join rows whose ``text`` and ``known`` columns are at most two edits apart, and add ``distance``.

    An edit inserts, deletes or replaces one code point. Strings should be unique on each side.
    """
    delta_range = range(-MAX_EDITS, MAX_EDITS + 1)
    length_deltas = [
        pair
        for pair in product(delta_range, repeat=2)
        if sum(map(abs, pair)) <= MAX_EDITS
    ]
    index = stage(_compute_signatures(reference_df, "known", [(0, 0)]))
    probes = _compute_signatures(query_df, "text", length_deltas)

    # Thousands of numbered addresses can share a signature, so salt the reference side to avoid skew.
    bucket_counts = index.groupBy("_signature").agg(
        ceil(count("*") / KNOWN_PER_SLICE).alias("_slices")
    )
    salted_index = skew_join(index, bucket_counts, "_signature", spread_by="_known")
    salted_index = salted_index.withColumn("_slice", pmod("_known", "_slices"))
    replicated_probes = skew_join(
        probes, bucket_counts, "_signature", spread_by="_text"
    )
    replicated_probes = replicated_probes.withColumn(
        "_slice", expr("explode(sequence(0, _slices - 1))")
    )
    pairs = stage(
        replicated_probes.hint("merge")
        .join(salted_index, ["_signature", "_slice"])
        .select("_text", "_known")
        .distinct()
    )

    candidates = pairs
    for df, text_col in ((query_df, "text"), (reference_df, "known")):
        hashed = df.withColumn(f"_{text_col}", xxhash64(text_col))
        candidates = skew_join(
            candidates, hashed, f"_{text_col}", spread_by=pairs.columns, keys_from=pairs
        )
    with_distance = candidates.drop(*pairs.columns).withColumn(
        "distance", levenshtein("text", "known", MAX_EDITS)
    )
    return with_distance.filter("distance >= 0")


def _compute_signatures(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Return each string's hash and signatures, given the possible length changes of the two omitted segments."""
    deltas_expr = f"inline(array({', '.join(f'struct{delta_pair}' for delta_pair in length_deltas)}))"

    def segment_offset_expr(segment: str) -> str:
        return f"int(({segment}) * _length DIV _pieces)"

    signature_expr = f"""xxhash64(_length, _i, _j,
        left({text_col}, {segment_offset_expr("_i")}),
        substring({text_col}, {segment_offset_expr("_i + 1")} + _grew_i + 1, {segment_offset_expr("_j")} - {segment_offset_expr("_i + 1")}),
        substring({text_col}, {segment_offset_expr("_j + 1")} + _grew_i + _grew_j + 1))"""
    return (
        df.repartition(get_target_parallelism(df.sparkSession))
        .selectExpr("*", f"{deltas_expr} AS (_grew_i, _grew_j)")
        .selectExpr("*", f"bigint(length({text_col})) - _grew_i - _grew_j AS _length")
        .selectExpr(
            "*",
            f"greatest({MIN_PIECES}, IF(_length > {LONG_TEXT_LENGTH}, 0, ceil(_length / 2))) AS _pieces",
        )
        .selectExpr("*", "explode(sequence(1, _pieces - 1)) AS _j")
        .selectExpr("*", "explode(sequence(0, _j - 1)) AS _i")
        # When both edits are in one segment, the other omitted segment is arbitrary, so keep only adjacent pairs.
        .filter(f"greatest(abs(_grew_i), abs(_grew_j)) < {MAX_EDITS} OR _j = _i + 1")
        .selectExpr(
            f"xxhash64({text_col}) AS _{text_col}", f"{signature_expr} AS _signature"
        )
    )
