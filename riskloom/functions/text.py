"""Text normalisation: display names of commodity slugs and number cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Slugs (hyphens read as blanks, compared lower-cased) whose display name is
# not plain title case.
NEWS_NAME_EXCEPTIONS: dict[str, str] = {
    "lpg": "LPG",
    "rapeseed oil": "Rapeseed",
    "brent crude oil": "Brent",
    "cement": "Cement",
    "steel": "Steel",
    "iron ore": "Iron Ore",
    "bitumen": "Bitumen",
    "urea": "Urea",
}


def title_words(c: Column) -> Column:
    """Upper-case the first character of every blank-separated word.

    The rest of each word is lower-cased; empty words (double blanks) stay
    empty, so the blanks are kept exactly.
    """
    words = F.split(c, " ", -1)
    return F.array_join(
        F.transform(
            words,
            lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ),
        " ",
    )


def display_name(c: Column | str, exceptions: dict[str, str] | None = None) -> Column:
    """Display name of a commodity slug.

    Hyphens become blanks; a name listed in ``exceptions`` (keys lower-case)
    takes the listed form, any other is title-cased word by word.
    """
    c = F.col(c) if isinstance(c, str) else c
    spaced = F.replace(c, F.lit("-"), F.lit(" "))
    result = title_words(spaced)
    if exceptions:
        key = F.lower(spaced)
        chain = None
        for raw, shown in exceptions.items():
            chain = (F.when if chain is None else chain.when)(key == F.lit(raw), F.lit(shown))
        result = chain.otherwise(result)
    return result


def news_display_name(c: Column | str) -> Column:
    """Display name used by the news feeds (with the standard exceptions)."""
    return display_name(c, NEWS_NAME_EXCEPTIONS)


def clean_number(c: Column | str) -> Column:
    """Number from text with thousands separators (``4,256.28``), else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(c, F.lit(","), F.lit("")).try_cast("double")
