"""Text cleaning and lenient parsing of text columns.

Every feed column lands as text, so numbers and dates are parsed here. All
parsers are total: text that does not have the expected shape becomes null
instead of raising, which keeps the jobs safe under ANSI mode.

Each expression has a SQL-text builder (``*_sql``) and a Column form. Wide
projections are assembled from the SQL text and sent to the JVM in one
``selectExpr`` call; the resulting plan is the same as with Column objects,
but building it costs one round trip instead of dozens per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: what counts as outer whitespace when a
# value is stripped (tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space, the en quad to
# hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space).
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085  "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# Optional sign, digits with an optional fraction or a leading point, and an
# optional exponent, up to the very end of the text. Thousands separators, currency, NaN and Infinity fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
YEAR_MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    out = []
    for ch in value:
        if ch in "'\\" or not ch.isprintable() or ch.isspace():
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


WHITESPACE_SQL = sql_string(WHITESPACE)


def clean_text_sql(e: str) -> str:
    return f"btrim(replace({e}, '\"', ''), {WHITESPACE_SQL})"


# A value made only of outer whitespace: the match fails at the first other
# character, so the test is cheap for ordinary values.
BLANK_PATTERN = "^[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]*$"


def is_blank_sql(e: str) -> str:
    return f"({e} RLIKE {sql_string(BLANK_PATTERN)})"


def parse_number_sql(e: str) -> str:
    return f"CASE WHEN {e} RLIKE {sql_string(NUMBER_PATTERN)} THEN try_cast({e} AS DOUBLE) END"


def parse_timestamp_sql(e: str) -> str:
    return f"CASE WHEN {e} RLIKE {sql_string(TIMESTAMP_PATTERN)} THEN try_cast({e} AS TIMESTAMP_NTZ) END"


def parse_year_month_sql(e: str) -> str:
    return (f"CASE WHEN {e} RLIKE {sql_string(YEAR_MONTH_PATTERN)} "
            f"THEN make_date(int(substr({e}, 1, 4)), int(substr({e}, 5, 2)), 1) END")


def rule_label_sql(e: str, rules: Sequence[tuple[str, Sequence[str]]]) -> str:
    low = f"lower({e})"
    arms = []
    for label, words in rules:
        cond = " OR ".join(f"contains({low}, {sql_string(w)})" for w in words)
        arms.append(f"WHEN {cond} THEN {sql_string(label)}")
    return "CASE " + " ".join(arms) + " END"


def clean_text(c: str | Column) -> Column:
    """Delete every double quote, then strip outer Unicode whitespace.

    Null stays null and an empty result stays empty; inner whitespace, case
    and accents are kept.
    """
    if isinstance(c, str):
        return F.expr(clean_text_sql(quoted(c)))
    return F.btrim(F.replace(c, F.lit('"'), F.lit("")), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the text is empty after stripping outer whitespace."""
    if isinstance(c, str):
        return F.expr(is_blank_sql(quoted(c)))
    return c.rlike(BLANK_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    if isinstance(c, str):
        return F.expr(parse_number_sql(quoted(c)))
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_timestamp(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' naming a real calendar time to timestamp_ntz.

    Other layouts, impossible dates and empty text become null. The type has
    no zone, so the session time zone never shifts a value.
    """
    if isinstance(c, str):
        return F.expr(parse_timestamp_sql(quoted(c)))
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_year_month(c: str | Column) -> Column:
    """Six-character 'yyyyMM' text to the first day of that month, else null."""
    if isinstance(c, str):
        return F.expr(parse_year_month_sql(quoted(c)))
    value = F.make_date(F.substring(c, 1, 4).cast("int"), F.substring(c, 5, 2).cast("int"), F.lit(1))
    return F.when(c.rlike(YEAR_MONTH_PATTERN), value)


def rule_label(text: str | Column, rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Label of the first rule with a keyword inside the lower-cased text.

    Keywords are plain substrings (no regex meaning), matched unanchored and
    accent-sensitively. Null text or no match gives null.
    """
    if isinstance(text, str):
        return F.expr(rule_label_sql(quoted(text), rules))
    lowered = F.lower(text)
    expr = None
    for label, words in rules:
        hit = None
        for w in words:
            cond = F.contains(lowered, F.lit(w))
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr
