"""Column expressions that clean extracted text into typed values.

All are native Spark expressions, so they run inside whole-stage codegen.
Trimming follows Unicode white space (Python's ``str.strip``), not Spark's
``trim``, which removes spaces only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse import schemas as S

# Unicode white space as Python's str.isspace sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
_SPLIT = rf"(?U){_WS}+"

# A finite decimal number: optional sign, digits, optional fraction or exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_HELPFUL_SENTENCE = r"([0-9]+) out of ([0-9]+) found this helpful"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_of(column: str, ids) -> Column:
    """Whether a column holds one of these whole numbers.

    The list goes to Spark as one text. ``isin`` makes a call for each number, and a
    warehouse has thousands of batches.
    """
    return F.expr(f"`{column}` IN ({', '.join(f'{i}L' for i in ids)})") if ids else F.lit(False)


def ustrip(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), _STRIP, "")


def blank_to_null(c) -> Column:
    """Exactly '' becomes NULL; white space and other text stay."""
    return F.nullif(_col(c), F.lit(""))


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def first_token(c) -> Column:
    """First white-space separated token of a text, NULL when there is none."""
    return F.get(F.split(ustrip(c), _SPLIT), 0)


def last_token(c) -> Column:
    parts = F.split(ustrip(c), _SPLIT)
    return F.get(parts, F.size(parts) - 1)


def count_token(token, to: str = "bigint") -> Column:
    """A count written with thousands commas ('1,234'), read as an integer; NULL otherwise."""
    return F.regexp_replace(_col(token), ",", "").try_cast(to)


def clean_title(raw_title) -> Column:
    """Trim, drop one leading rank number ('12. '), and mark a missing title 'N/A'."""
    stripped = ustrip(raw_title)
    return F.coalesce(F.regexp_replace(stripped, r"(?U)^\d+\.\s*", ""), F.lit("N/A"))


def title_id(href) -> Column:
    """The segment after the first '/title/' of a link, up to the next '/'; NULL if none."""
    href = _col(href)
    return F.when(href.contains("/title/"),
                  blank_to_null(F.regexp_extract(href, r"/title/([^/]*)", 1)))


def vote_count(label) -> Column:
    """A vote label such as '87', '1.2K' or '4.1M' as a whole number.

    With 'K' or 'M' the rest is read as a double, scaled in double arithmetic
    and truncated toward zero (so '32.3K' is 32299). An absent label is 0;
    one that does not read as a number is NULL.
    """
    label = _col(label)

    def scaled(unit: str, factor: float) -> Column:
        number = ustrip(F.replace(label, F.lit(unit), F.lit(""))).try_cast("double")
        return (number * F.lit(factor)).try_cast("bigint")

    return (F.when(label.isNull(), F.lit(0).cast("bigint"))
            .when(label.contains("K"), scaled("K", 1000.0))
            .when(label.contains("M"), scaled("M", 1000000.0))
            .otherwise(ustrip(label).try_cast("bigint")))


def helpful_votes(sentence) -> tuple[Column, Column]:
    """(helpful, not helpful) from 'X out of Y found this helpful'; (0, 0) without a match."""
    sentence = _col(sentence)
    found = F.coalesce(sentence.rlike(_HELPFUL_SENTENCE), F.lit(False))
    x = F.regexp_extract(sentence, _HELPFUL_SENTENCE, 1).try_cast("bigint")
    y = F.regexp_extract(sentence, _HELPFUL_SENTENCE, 2).try_cast("bigint")
    zero = F.lit(0).cast("bigint")
    return F.when(found, x).otherwise(zero), F.when(found, y - x).otherwise(zero)


LEGACY_DATE_FORMAT = "d MMMM yyyy"   # 5 March 2024
MODERN_DATE_FORMAT = "MMM d, yyyy"   # Mar 5, 2024


def review_date(raw_date, layout) -> Column:
    """A review date of either layout as a DATE; missing, empty or impossible dates are NULL."""
    raw_date, layout = _col(raw_date), _col(layout)
    return (F.when(layout == "legacy", F.try_to_date(raw_date, LEGACY_DATE_FORMAT))
            .otherwise(F.try_to_date(raw_date, MODERN_DATE_FORMAT)))


def iso_date(text) -> Column:
    """'YYYY-MM-DD' text as a DATE; NULL when empty or invalid."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def rating_value(text) -> Column:
    """A rating text as a finite double; placeholders and other text are NULL."""
    trimmed = ustrip(text)
    number = F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def gender_label(code) -> Column:
    """Person gender code as a label; unknown codes give their decimal text."""
    code = _col(code)
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for value, label in S.GENDER_LABELS.items():
        expr = expr.when(code == value, F.lit(label))
    return expr.otherwise(code.cast("string"))


def poster_url(path) -> Column:
    """Full poster URL for a non-empty poster path, else NULL."""
    return F.concat(F.lit(S.POSTER_URL_PREFIX), blank_to_null(path))


def with_placeholders(rating, summary, text, author) -> list[Column]:
    """Review fields with their placeholders where the page lacks the element."""
    return [
        F.coalesce(_col(rating), F.lit(S.NO_RATING)).alias("rating"),
        F.coalesce(_col(summary), F.lit(S.NO_SUMMARY)).alias("summary"),
        F.coalesce(_col(text), F.lit(S.NO_CONTENT)).alias("text"),
        F.coalesce(_col(author), F.lit(S.UNKNOWN_AUTHOR)).alias("author"),
    ]
