"""Group rare spelling variants under much more frequent words at edit distance one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.lists import make_struct
from tallyhouse.llm.frames import lower_ascii
from tallyhouse.llm.trie_frontier import find_one_edit_pairs
from tallyhouse.runtime import materialise, materialise_as_parquet

MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10
# ASCII letters, and the last 64 code points of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` LETTERS, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows are all processed, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{LETTERS}]{{{max(min_length, 1)},}}+"), 0
    )
    return documents.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lower_ascii(col("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and at least `min_count` occurrences.

    `n` is the word's frequency, and `n_near` is the number of qualifying words at edit distance one. The most
    frequent of these neighbours (the lexicographically smallest on a tie) becomes `form`, with frequency
    `form_n`, if it is at least `dominance` times as frequent as the word; otherwise both are null. `root` is
    the end of the chain of `form` links, or the word itself if it has no form.

    There is no maximum word length. Null words and other columns are ignored, and empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    word_counts = (
        occurrences.filter(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = materialise_as_parquet(word_counts.filter(col("n") >= min_count), "words")

    symmetric_pairs = find_one_edit_pairs(words).selectExpr(
        "stack(2, word, near, near, word) AS (word, near)"
    )
    neighbours = (
        symmetric_pairs.join(words.toDF("near", "near_n"), "near")
        .groupBy("word")
        .agg(
            *alias_columns(
                n_near=count("*"),
                commonest=F.min(make_struct(negated=-col("near_n"), word="near")),
            )
        )
    )
    form_n = -col("commonest.negated")
    is_variant = form_n >= dominance * col("n")
    forms = words.join(neighbours, "word", "left").select(
        "word",
        *alias_columns(form=when(is_variant, col("commonest.word")), n="n"),
        *alias_columns(n_near=zeroifnull("n_near"), form_n=when(is_variant, form_n)),
    )
    forms = materialise_as_parquet(forms, "forms")
    return forms.join(_resolve_root_forms(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Find the root of each word that has a form by pointer jumping, which doubles the distance covered per iteration."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = materialise(roots.join(roots.toDF("root", "further"), "root", "left"))
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots
