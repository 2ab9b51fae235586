"""Text-to-number parsing against a direct Python statement of the rule, on random and odd inputs."""

import random
import re
from fractions import Fraction

from lumenflow.functions.numbers import parse_double, parse_int, parse_long, parse_long_truncated

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def exact(text):
    """The value, with exponents beyond any range cut down."""
    digits, _, power = text.lower().partition("e")
    return Fraction(digits) * Fraction(10) ** max(-999, min(999, int(power or 0)))


def expected(text):
    if text is None:
        return None, None, None, None
    t = text.strip(WHITESPACE)
    if not PLAIN.fullmatch(t):
        return None, None, None, None
    d = exact(t)
    as_int = int(d) if d.denominator == 1 and -2 ** 31 <= d <= 2 ** 31 - 1 else None
    as_long = int(d) if d.denominator == 1 and -2 ** 63 <= d <= 2 ** 63 - 1 else None
    trunc = int(d) if -2 ** 63 <= int(d) <= 2 ** 63 - 1 else None
    return float(t), as_int, as_long, trunc


def test_parsing_matches_the_rule(spark):
    rng = random.Random(3)
    pieces = ["1", "0", "9", "12", ".", ",", "e", "E", "-", "+", " ", "　", "万", "年", "(", ")", "NaN",
              "inf", "_", "5"]
    # made-up text-export values: the odd forms a scraped catalog holds, and random mixtures
    values = ["8.5", " 8.5", "8.50", "8,5", "85e-1", "1994.0", "(1994)", "1994年", "12,345", "1.2万", "-1", "-0",
              "NaN", "n/a", "暂无评分", "unknown", "", None, "8.", ".5", "+3", "1e3", "1e-3", "2147483647",
              "2147483648", "-2147483648", "9223372036854775807", "9223372036854775808", "1.5e2", "　1994　",
              "1_000", "0x10", "1e-30", "1990.0000000000000000001", "12.9999999999999999999", "1e25", "1e999", "-1e-400",
              "0e99999999999", "1e99999999999", "000000000000000000000000000000000000000000012", "１９９４", "12.9", "-12.9"]
    values += ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(1500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    rows = df.select("i", parse_double("v").alias("d"), parse_int("v").alias("n"), parse_long("v").alias("l"),
                     parse_long_truncated("v").alias("t")).collect()
    for r in rows:
        want = expected(values[r.i])
        assert (r.d, r.n, r.l, r.t) == want, repr(values[r.i])
