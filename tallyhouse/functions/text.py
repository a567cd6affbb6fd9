"""Text normalisation and collation functions for comparing and sorting Portuguese names."""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import collate, lower, regexp_replace, translate, upper

from tallyhouse.functions.columns import ColumnOrName

# Map each precomposed letter in the Latin Unicode blocks to its base letter without diacritics.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, chain(range(0xC0, 0x250), range(0x1E00, 0x1F00)))
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def strip_accents(text: ColumnOrName) -> Column:
    translated = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(translated, r"\p{M}", "")


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase the text and strip accents, preserving spaces and punctuation."""
    return lower(strip_accents(text))


def normalise_name(name: ColumnOrName) -> Column:
    """Normalise a name to A-Z and 0-9 so matching ignores case, accents, spaces and punctuation."""
    return regexp_replace(upper(strip_accents(name)), "[^A-Z0-9]", "")


def portuguese_sort_key(text: ColumnOrName) -> Column:
    """Return a sort key that uses Portuguese collation instead of code point order."""
    return collate(text, "pt")
