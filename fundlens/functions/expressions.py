"""Column expressions used across the jobs.

Everything here builds plain Spark ``Column`` expressions, so the rules run
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it (Java's (?U)\s plus the
# four ASCII separator controls).
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"

# A Monday used as the origin of weekday arithmetic.
_EPOCH_MONDAY = "1970-01-05"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even if a lambda in ``body`` uses it for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(col_(c), _STRIP, "")


def normalize_ticker(c: str | Column) -> Column:
    """Trimmed, upper-cased security identifier."""
    return F.upper(strip_ws(c))


def is_finite_positive(c: str | Column) -> Column:
    """True for a finite number above zero.

    Spark orders NaN above +Infinity, so ``x < inf`` rejects both.
    """
    x = col_(c)
    return x.isNotNull() & (x > F.lit(0.0)) & (x < F.lit(float("inf")))


def previous_weekday(d: str | Column) -> Column:
    """The weekday before a date: Monday gives Friday, Sunday gives Friday."""
    d = col_(d)
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    return (F.when(dow == 2, F.date_sub(d, 3))
            .when(dow == 1, F.date_sub(d, 2))
            .otherwise(F.date_sub(d, 1)))


def _days_from_epoch(d: Column) -> Column:
    return F.datediff(d, F.lit(_EPOCH_MONDAY).cast("date"))


def weekdays_before(d: str | Column) -> Column:
    """Number of Monday-Friday dates in [epoch, d)."""
    n = _days_from_epoch(col_(d))
    r = F.pmod(n, F.lit(7))
    weeks = ((n - r) / 7).cast("long")
    return weeks * 5 + F.least(r, F.lit(5))


def business_day_lag(as_of: str | Column, run: str | Column,
                     unknown: int = 999) -> Column:
    """Weekdays d with as_of <= d < run; negative when as_of is later.

    Both directions reduce to the difference of weekday counts from a fixed
    Monday, so no calendar table or UDF is needed.  NULL dates give
    ``unknown``.
    """
    a, r = col_(as_of), col_(run)
    lag = (weekdays_before(r) - weekdays_before(a)).cast("int")
    return F.when(a.isNull() | r.isNull(), F.lit(unknown)).otherwise(lag)


def weekdays_back(d: str | Column, k: str | Column) -> Column:
    """The weekday k weekdays before weekday d (d itself when k = 0)."""
    n = _days_from_epoch(col_(d))
    r = F.pmod(n, F.lit(7))
    b = ((n - r) / 7).cast("long") * 5 + F.least(r, F.lit(4)) - col_(k)
    rb = F.pmod(b, F.lit(5))
    days = ((b - rb) / 5).cast("long") * 7 + rb
    return F.date_add(F.lit(_EPOCH_MONDAY).cast("date"), days.cast("int"))


def count_char(c: str | Column, ch: str) -> Column:
    """Occurrences of a single character."""
    x = col_(c)
    return F.length(x) - F.length(F.replace(x, F.lit(ch), F.lit("")))


def any_substring(c: str | Column, words: Iterable[str],
                  ignore_case: bool = True) -> Column:
    """True when the text contains any of the words as a substring."""
    alt = "|".join(re.escape(w) for w in words)
    flags = "(?i)" if ignore_case else ""
    return col_(c).rlike(f"{flags}(?:{alt})")


# Characters replaced in safe file names, and reserved device names.
UNSAFE_NAME_CHARS = r'[<>:"/|?*\x00-\x1f]+'
RESERVED_DEVICE_NAMES = [
    "CON", "PRN", "AUX", "NUL",
    "COM1", "COM2", "COM3", "COM4", "COM5", "COM6", "COM7", "COM8", "COM9",
    "LPT1", "LPT2", "LPT3", "LPT4", "LPT5", "LPT6", "LPT7", "LPT8", "LPT9",
]


def safe_name(c: str | Column, max_len: int = 120) -> Column:
    """File-system safe job name.

    Unsafe characters become '_', white-space runs one space, the text is
    trimmed, trailing dots go, it is cut to ``max_len`` and trimmed again;
    empty gives 'holdings' and reserved device names get '_ETF'.
    """
    x = F.coalesce(col_(c), F.lit(""))
    x = F.regexp_replace(x, UNSAFE_NAME_CHARS, "_")
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    x = strip_ws(x)
    x = F.regexp_replace(x, r"\.+$", "")
    x = strip_ws(F.substring(x, 1, max_len))
    x = F.when(x == "", F.lit("holdings")).otherwise(x)
    return F.when(F.upper(x).isin(RESERVED_DEVICE_NAMES),
                  F.concat(x, F.lit("_ETF"))).otherwise(x)


_NUMBER = r"(?i)^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?|nan)$"


def lenient_number(c: str | Column) -> Column:
    """Read a measure text as a double; unreadable or NULL gives 0.

    ',', '$' and '%' are removed first; sign, exponent, inf and nan are
    accepted.  The regex guard keeps Spark's looser cast (which takes '12d'
    or '5F') from accepting text a strict reader would reject.
    """
    x = strip_ws(F.translate(col_(c), ",$%", ""))
    ok = x.rlike(_NUMBER)
    nan = F.lower(x).isin("+nan", "-nan")
    return (F.when(nan, F.lit(float("nan")))
            .when(ok, F.coalesce(x.try_cast("double"), F.lit(0.0)))
            .otherwise(F.lit(0.0)))


# Shares are summed as exact decimals: a double sum depends on the order of
# its terms, which would make "did the total change" tests flip between runs.
EXACT_SUM_TYPE = "decimal(38,10)"
EXACT_FROM, EXACT_BELOW = 1e-3, 1e22


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of finite doubles, returned as double.

    Groups with a value too small or too large for exact decimals are summed as
    doubles instead, so every finite value counts.
    """
    x = col_(c)
    size = F.abs(x)
    beyond = F.count_if((x != 0) & ((size < EXACT_FROM) | (size >= EXACT_BELOW)))
    return F.when(beyond == 0, F.try_sum(x.try_cast(EXACT_SUM_TYPE)).cast("double")).otherwise(F.sum(x))
