"""An exact edit-distance similarity join whose filter becomes more selective as a state's name count grows.

Two names are *similar* if their edit distance is at most d = floor(2n / 5), where n is the length of the
longer name. This is a similarity of at least 0.6. If a known (reference) name is split into d + k segments,
d edits leave at least k unchanged. These k can be chosen so that each is preceded by exactly as many edits
as skipped segments, which bounds its shift in the sought (query) name. Names are joined on a *signature* of
k such segments, and edit distance is computed only for pairs that share one. For k = 1 this is the method of
Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2011).

A single segment has two or three letters, so it matches a fixed fraction of all pairs. Each additional
segment produces more signatures per name but far fewer false positives. Therefore k (the `pieces` column) is
chosen per *block* (state, known name length and edit limit) from the number of names in the block. The result
is the same for every k.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, expr, lit, struct

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.runtime import get_shuffle_partitions

PIECE_COUNTS = (1, 2, 3, 4)

_BLOCKING_KEY = ["sg_uf", "known_length", "max_edits"]
# Each letter in a signature reduces the chance of a random match between place names by roughly this factor.
_ODDS_PER_LETTER = 7


def find_similar_names(
    sought_names: DataFrame,
    known_names: DataFrame,
    piece_counts: Sequence[int] = PIECE_COUNTS,
) -> DataFrame:
    """Find all similar pairs within each state between two (state, name) tables. Null and empty names never match.

    Returns `sg_uf`, `sought`, `known` and `similarity`, which is 1 - edits / n. A sought name is several
    times more expensive to process than a known name, so `sought_names` should be the smaller table.
    `piece_counts` lists the allowed numbers of segments per signature and affects performance only.
    """
    # Each letter present in only one of the two names requires an edit, giving a lower bound on edit distance.
    min_edits = "greatest(bit_count(sought_letters & ~known_letters), bit_count(known_letters & ~sought_letters))"
    return (
        join_on_signature(*build_signatures(sought_names, known_names, piece_counts))
        .filter(f"{min_edits} <= max_edits")
        .groupBy("sg_uf", "sought", "known")
        .agg(expr("levenshtein(sought, known, max(max_edits)) AS edits"))
        .filter("edits >= 0")
        .selectExpr(
            "sg_uf",
            "sought",
            "known",
            "1 - edits / greatest(length(sought), length(known)) AS similarity",
        )
    )


def build_signatures(
    sought_names: DataFrame,
    known_names: DataFrame,
    piece_counts: Sequence[int] = PIECE_COUNTS,
) -> tuple[DataFrame, DataFrame]:
    """Build signatures for the sought and known names. Similar names share at least one signature."""
    if not piece_counts or min(piece_counts) < 1:
        raise ValueError("A signature needs at least one piece")
    candidate_lengths = (
        "sequence(int((3 * length(sought) + 4) div 5), int(5 * length(sought) div 3))"
    )
    sought_by_block = (
        _distinct_names(sought_names, "sought")
        .selectExpr("*", f"explode({candidate_lengths}) AS known_length")
        .selectExpr(
            "*", "int(2 * greatest(length(sought), known_length) div 5) AS max_edits"
        )
    )
    # Segment each known name once for every edit limit that a sought name could require.
    edit_limits = "sequence(int(2 * length(known) div 5), int(2 * length(known) div 3))"
    known_by_block = _distinct_names(known_names, "known").selectExpr(
        "*", "length(known) AS known_length", f"explode({edit_limits}) AS max_edits"
    )
    blocks = broadcast_if_small(
        _choose_piece_counts(sought_by_block, known_by_block, piece_counts)
    )
    max_segments = blocks.agg(F.max("pieces")).first()[0] or 1
    return (
        _generate_signatures(
            sought_by_block.join(blocks, _BLOCKING_KEY),
            "sought",
            max_segments,
            shifting=True,
        ),
        _generate_signatures(
            known_by_block.join(blocks, _BLOCKING_KEY),
            "known",
            max_segments,
            shifting=False,
        ),
    )


def join_on_signature(
    sought_signatures: DataFrame, known_signatures: DataFrame
) -> DataFrame:
    """Return candidate pairs, with one row per signature shared by a sought name and a known name."""
    # Force a sort-merge join: Spark's size estimate ignores explode, so it could wrongly choose a broadcast.
    return known_signatures.join(
        sought_signatures.hint("merge"), [*_BLOCKING_KEY, "signature"]
    )


def _distinct_names(names: DataFrame, column: str) -> DataFrame:
    """Deduplicate names and add a bitmask of their letters, hashing each occurrence of a letter separately."""
    letter = f"substr({column}, place, 1)"
    occurrence = f"place - length(replace(left({column}, place), {letter}))"
    bit = f"shiftleft(1L, ascii({letter}) + 26 * ({occurrence}))"
    letter_mask = f"aggregate(sequence(1, length({column})), 0L, (bits, place) -> bits | {bit}) AS {column}_letters"
    # Names are much smaller than the signatures they expand into, so AQE must not coalesce these partitions.
    return (
        names.toDF("sg_uf", column)
        .filter(f"{column} != ''")
        .repartition(get_shuffle_partitions(names.sparkSession), "sg_uf", column)
        .distinct()
        .selectExpr("*", letter_mask)
    )


def _choose_piece_counts(
    sought_by_block: DataFrame, known_by_block: DataFrame, piece_counts: Sequence[int]
) -> DataFrame:
    """For each block with names on both sides, choose the segment count (`pieces`) with the fewest estimated rows."""
    # Edits not consumed by the length difference can shift segments in either direction.
    slack = (
        "(pow(max_edits, 2) - pow(length(sought) - known_length, 2)) / (max_edits + 1)"
    )
    sought_stats = sought_by_block.groupBy(*_BLOCKING_KEY).agg(
        F.count("*").alias("n_sought"), expr(f"avg({slack}) AS slack")
    )
    known_stats = known_by_block.groupBy(*_BLOCKING_KEY).agg(
        F.count("*").alias("n_known")
    )
    estimates = [
        struct(_estimate_row_count(count).alias("rows"), lit(count).alias("pieces"))
        for count in piece_counts
    ]
    return sought_stats.join(known_stats, _BLOCKING_KEY).select(
        *_BLOCKING_KEY, array_min(array(*estimates))["pieces"].alias("pieces")
    )


def _estimate_row_count(num_segments: int) -> Column:
    """Estimate a block's signature count on both sides plus its number of false-positive matches."""
    num_combinations = " * ".join(
        f"(max_edits + {n}) / {n}" for n in range(1, num_segments + 1)
    )
    num_shifts = f"pow(1 + slack / {num_segments + 1}, {num_segments})"
    signature_length = f"least({num_segments} * known_length / (max_edits + {num_segments}), known_length - max_edits)"
    false_positives = f"n_known / pow({_ODDS_PER_LETTER}, {signature_length})"
    return expr(
        f"{num_combinations} * (n_known + n_sought * {num_shifts} * (1 + {false_positives}))"
    )


def _generate_signatures(
    names: DataFrame, column: str, max_segments: int, shifting: bool
) -> DataFrame:
    """Generate a `signature` per left-to-right selection of `pieces` segments and, if `shifting`, per valid shift.

    Each skipped segment accounts for one edit. A segment's shift differs from the previous one's by at most
    `gap`, the number of segments skipped between them. The remaining edits must still cover the length difference.
    """
    length_diff = f"(length({column}) - known_length)"
    remaining_edits = "(max_edits - skipped)"
    shifts = f"sequence(greatest(shift - gap, {length_diff} - {remaining_edits}), least(shift + gap, {length_diff} + {remaining_edits}))"
    df = names.selectExpr("*", "0 AS skipped", "0 AS shift", "0L AS signature")
    for num_selected in range(max_segments):
        is_complete = f"pieces <= {num_selected}"
        df = df.withColumn(
            "gap",
            expr(f"explode(sequence(0, if({is_complete}, 0, {remaining_edits})))"),
        )
        df = df.withColumn("skipped", expr("skipped + gap"))
        if shifting:
            df = df.withColumn("shift", expr(f"explode({shifts})"))
        start, end = (
            f"int(bigint(skipped + {boundary}) * known_length div (max_edits + pieces) + shift)"
            for boundary in (num_selected, num_selected + 1)
        )
        next_signature = (
            f"xxhash64(signature, gap, substr({column}, {start} + 1, {end} - {start}))"
        )
        df = df.filter(f"{is_complete} OR ({start} >= 0 AND {end} <= length({column}))")
        df = df.withColumn(
            "signature", expr(f"if({is_complete}, signature, {next_signature})")
        )
    return df.select(*_BLOCKING_KEY, "signature", column, f"{column}_letters")
