"""Name normalization (accents, case, whitespace) and collation."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    upper,
)

from ballotgrid.functions.columns import ColumnOrName, to_column

_COMBINING_ACCENTS = "[\u0300-\u036f]"


def _build_base_letter_map() -> dict[str, str]:
    """Map each precomposed letter in the European scripts to its unaccented base letter."""
    letters = map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x2000)])
    unaccented = {
        c: re.sub(_COMBINING_ACCENTS, "", unicodedata.normalize("NFD", c))
        for c in letters
    }
    return {
        letter: base
        for letter, base in unaccented.items()
        if len(base) == 1 and base != letter
    }


_BASE_LETTER_MAP = _build_base_letter_map()


def strip_accents(text: ColumnOrName) -> Column:
    """Remove both precomposed and combining accents, e.g. `Ñ` becomes `N`."""
    translated = translate(
        text, "".join(_BASE_LETTER_MAP), "".join(_BASE_LETTER_MAP.values())
    )
    return regexp_replace(translated, _COMBINING_ACCENTS, "")


def strip_space(text: ColumnOrName) -> Column:
    """Strip all leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return regexp_replace(text, r"(?U)^\s+|(?<!\s)\s++\z", "")


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name so spelling variants match, e.g. ` unión  cívica` becomes `UNION CIVICA`."""
    return upper(trim(regexp_replace(strip_accents(name), r"(?U)\s+", " ")))


def slug(name: ColumnOrName) -> Column:
    """A name as a folder name: `Gobernador(a)` gives `gobernador-a`."""
    hyphenated = regexp_replace(lower(strip_accents(name)), "[^a-z0-9]+", "-")
    return trim(hyphenated, lit("-"))


def spanish_sort_key(name: ColumnOrName) -> Column:
    """Return a case- and accent-insensitive sort key, except that `ñ` sorts after `n`."""
    return collate(to_column(name), "es_CI_AI")


def last_word(text: ColumnOrName) -> Column:
    """Extract the last whitespace-delimited word."""
    return regexp_extract(text, r"(?U)(\S+)\s*\z", 1)


def storage_name(name: ColumnOrName) -> Column:
    """Lowercase a name and replace spaces with underscores, preserving accents."""
    return translate(lower(name), " ", "_")
