"""Salary parsing as Spark expressions.

A benefits text becomes salary *mentions* (matches of seven fixed patterns),
each mention becomes an *interval* in whole millions of dong, and each interval
becomes 5-million-dong *buckets*. All of it is built-in string, regex, math and
array functions, so a posting's buckets are computed inside its own row with no
shuffle; the same expressions build the exploded mention tables.

Every function takes and returns a ``Column`` so it works both on a column of
an exploded mention table and on the variable of a ``transform`` lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT_SALARY, SalarySettings

# The seven salary patterns, as (pattern number, capture group, regex). Each is
# matched case-insensitively (Unicode rules) against NFKC-normalised benefits.
# Runs are bounded by {1,64} and {1,8} so that long digit, space or hyphen runs
# cannot blow up the backtracking matcher.
#   1: the number after "lương từ"/"lương " (salary from)
#   2: a number or range before "đồng"
#   3: whole millions written out with separators, 12.000.000
#   4: a number or range before "triệu" (million) or "m"
#   5: "$" then digits
#   6: digits and dots, then "usd" or "$"
#   7: whole millions with commas, 18,000,000
SALARY_PATTERNS = (
    (1, 1, r"lương(?:từ| ){1,64} ([0-9.]+)"),
    (2, 1, r"([0-9. -]{1,64}(?:triệu| ){1,8})đồng"),
    (3, 0, r"[0-9.,]{1,64}[^\n]000[^\n]000"),
    (4, 0, r"[0-9 -]{1,64}[0-9] *(?:triệu|m)"),
    (5, 0, r"[$][0-9]+"),
    (6, 0, r"[0-9.]{1,64} *(?:usd|[$]){1,8}"),
    (7, 0, r"[0-9.,]{1,64},000,000"),
)

# Case-insensitive with Unicode case folding, so "TRIỆU" matches "triệu".
REGEX_FLAGS = "(?iu)"

# Lower-case literals at least one of which every match of a pattern holds.
# A text without any of them cannot match, so the pattern is not run on it:
# this keeps long runs of digits, spaces or hyphens from paying for the
# backtracking of patterns that could never match there.
PATTERN_LITERALS = {
    1: ("lương",),
    2: ("đồng",),
    3: ("000",),
    4: ("triệu", "m"),
    5: ("$",),
    6: ("usd", "$"),
    7: (",000,000",),
}

# Spellings of "million" that the dong rule expands to six zeros.
MILLION_WORDS = ("triệu", "Triệu", "TRIỆU", "m", "M")

KIND_USD = "usd"
KIND_POINT = "vnd_point"
KIND_RANGE = "vnd_range"
KIND_UNPARSED = "unparsed"

_ALL_DIGITS = r"^[0-9]+$"
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _digits_to_long(s: Column) -> Column:
    """ASCII digits within 64 bits as bigint, else NULL."""
    return F.when(s.rlike(_ALL_DIGITS), s.try_cast("bigint"))


def _trim_space(s: Column) -> Column:
    return F.regexp_replace(s, _OUTER_SPACE, "")


def mention_arrays(text: Column) -> list[tuple[int, Column]]:
    """(pattern number, array of its matches) for each salary pattern."""
    lowered = F.lower(text)
    out = []
    for num, group, regex in SALARY_PATTERNS:
        may_match = F.lit(False)
        for literal in PATTERN_LITERALS[num]:
            may_match = may_match | lowered.contains(literal)
        matches = F.regexp_extract_all(text, F.lit(REGEX_FLAGS + regex), F.lit(group))
        out.append((num, F.when(may_match, matches).otherwise(F.array().cast("array<string>"))))
    return out


def all_mentions(text: Column) -> Column:
    """Every match of every pattern, pattern by pattern, left to right."""
    return F.concat(*[arr for _, arr in mention_arrays(text)])


def mention_structs(text: Column) -> Column:
    """array<struct<pattern int, seq int, mention string>> of all matches."""
    def tagged(num):
        return lambda m, i: F.struct(F.lit(num).alias("pattern"), i.alias("seq"), m.alias("mention"))

    return F.concat(*[F.transform(arr, tagged(num)) for num, arr in mention_arrays(text)])


def usd_amount(m: Column) -> Column:
    """Whole dollars of a dollar mention, else NULL.

    With a '$', drop the first character if it is '$', else the last one;
    without, remove every 'USD', or failing that every 'usd' (other casings are
    not dollars). Dots are removed and outer spaces trimmed before parsing.
    """
    stripped = (
        F.when(m.contains("$"),
               F.when(m.startswith("$"), m.substr(F.lit(2), F.length(m)))
               .otherwise(m.substr(F.lit(1), F.length(m) - 1)))
        .when(m.contains("USD"), F.replace(m, F.lit("USD"), F.lit("")))
        .when(m.contains("usd"), F.replace(m, F.lit("usd"), F.lit("")))
    )
    return _digits_to_long(_trim_space(F.replace(stripped, F.lit("."), F.lit(""))))


def dollars_to_millions(usd: Column, settings: SalarySettings = DEFAULT_SALARY) -> Column:
    """floor(usd x dong_per_dollar / 1,000,000) without 64-bit overflow."""
    exact = usd.cast("decimal(38,0)") * F.lit(settings.dong_per_dollar).cast("decimal(20,0)")
    return F.floor(exact / F.lit(1_000_000)).try_cast("bigint")


def dong_millions(m: Column) -> Column:
    """The dong rule: whole millions of a dong amount, else NULL.

    Trim, expand the words for million and the letter m to six zeros, delete
    dots, spaces and commas, then floor-divide the number by a million.
    """
    expanded = F.regexp_replace(_trim_space(m), "|".join(MILLION_WORDS), "000000")
    digits = F.regexp_replace(expanded, r"[., ]", "")
    return F.call_function("div", _digits_to_long(digits), F.lit(1_000_000))


def _range_start(part: Column) -> Column:
    """First part of a range, already in millions: dots and commas deleted."""
    return _digits_to_long(_trim_space(F.regexp_replace(part, r"[.,]", "")))


def _split_mention(m: Column, settings: SalarySettings) -> Column:
    """Stage 1: the dollar reading, and the parts of the dong reading."""
    return F.struct(
        dollars_to_millions(usd_amount(m), settings).alias("usd"),
        F.split(F.btrim(_trim_space(m), F.lit("-")), "-", -1).alias("parts"),
    )


def _read_parts(s: Column) -> Column:
    """Stage 2: each needed number read once."""
    parts = s.getField("parts")
    return F.struct(
        s.getField("usd").alias("usd"),
        (F.size(parts) == 1).alias("one_part"),
        dong_millions(parts.getItem(0)).alias("point"),
        _range_start(parts.getItem(0)).alias("start"),
        dong_millions(F.get(parts, 1)).alias("end"),
    )


def _classify(r: Column) -> Column:
    """Stage 3: kind and bounds from the readings."""
    usd, one, point, start, end = (r.getField(f) for f in ("usd", "one_part", "point", "start", "end"))
    is_range = ~one & start.isNotNull() & end.isNotNull()
    kind = (
        F.when(usd.isNotNull(), F.lit(KIND_USD))
        .when(one & point.isNotNull(), F.lit(KIND_POINT))
        .when(is_range, F.lit(KIND_RANGE))
        .otherwise(F.lit(KIND_UNPARSED))
    )
    low = F.when(usd.isNotNull(), usd).when(one, point).when(is_range, start)
    high = F.when(usd.isNotNull(), usd).when(one, point).when(is_range, end)
    return F.struct(kind.alias("kind"), low.alias("low"), high.alias("high"))


def interval(m: Column, settings: SalarySettings = DEFAULT_SALARY) -> Column:
    """struct<kind string, low bigint, high bigint> of one mention.

    Dollars first; otherwise trim white space then hyphens and split on '-':
    one part is a dong point, two or more a dong range from the first part (in
    millions) to the second (by the dong rule). A failed read is 'unparsed'.
    """
    return _classify(_read_parts(_split_mention(m, settings)))


def interval_column(mention: Column, settings: SalarySettings = DEFAULT_SALARY) -> Column:
    """interval() of a mention column through the staged array form, so the
    mention tables and the per-posting buckets share one evaluation path."""
    return intervals(F.array(mention), settings).getItem(0)


def intervals(mentions: Column, settings: SalarySettings = DEFAULT_SALARY) -> Column:
    """interval() of every element of a mention array, one stage at a time so
    that each reading is computed once per mention."""
    staged = F.transform(mentions, lambda m: _split_mention(m, settings))
    return F.transform(F.transform(staged, _read_parts), _classify)


def point_bucket(amount: Column, settings: SalarySettings = DEFAULT_SALARY) -> Column:
    """Lower bound of the amount's bucket, everything from the top up in the top bucket."""
    w = settings.bucket_width
    return F.when(
        amount.isNotNull(),
        (F.least(F.floor(amount / F.lit(w)), F.lit(settings.top_index)) * F.lit(w)).cast("int"),
    )


def range_buckets(low: Column, high: Column, settings: SalarySettings = DEFAULT_SALARY) -> Column:
    """Every bucket from low's to high's, both included; only the top end is capped.

    Empty when the lower bucket exceeds the upper one. NULL bounds give [].
    """
    w, top = F.lit(settings.bucket_width), F.lit(settings.top_index)
    first, last = F.floor(low / w), F.least(F.floor(high / w), top)
    # Numbers of buckets are compared and capped before they are multiplied, which amounts near 2^63 would not survive.
    return F.when(
        low.isNotNull() & high.isNotNull() & (first <= last),
        F.sequence((F.least(first, top) * w).cast("int"), (last * w).cast("int"), w),
    ).otherwise(F.array().cast("array<int>"))


def interval_buckets(iv: Column, settings: SalarySettings = DEFAULT_SALARY) -> Column:
    """array<int> of buckets of one interval struct (kind, low, high)."""
    kind = iv.getField("kind")
    return (
        F.when(kind.isin(KIND_USD, KIND_POINT), F.array(point_bucket(iv.getField("low"), settings)))
        .when(kind == KIND_RANGE, range_buckets(iv.getField("low"), iv.getField("high"), settings))
        .otherwise(F.array().cast("array<int>"))
    )


def salary_buckets(normalised_text: Column, settings: SalarySettings = DEFAULT_SALARY) -> Column:
    """Sorted distinct buckets of every mention in an NFKC text; [] for none or NULL."""
    text = F.coalesce(normalised_text, F.lit(""))
    ivs = intervals(all_mentions(text), settings)
    buckets = F.flatten(F.transform(ivs, lambda iv: interval_buckets(iv, settings)))
    return F.array_sort(F.array_distinct(buckets)).cast("array<int>")
