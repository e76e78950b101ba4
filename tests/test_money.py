from decimal import Decimal
from fractions import Fraction

import pytest

from ordertide.functions.money import ratio, rounded_ratio

# Sums and counts whose ratio is a half, or lies just beside one.
CASES = [("0.500000", 1), ("1.500000", 1), ("2.500000", 1), ("1499999.999999", 3000000), ("1500000.000001", 3000000)]
CASES += [("4.999999", 10000000), ("0.135000", 27), ("100.000000", 3), ("0.000000", 7), ("14874980.757341", 2800), ("7.000000", 0)]


@pytest.mark.parametrize("digits", [0, 2])
def test_ratios_are_rounded_once(spark, digits):
    rows = spark.createDataFrame([(Decimal(a), n) for a, n in CASES], "total decimal(38,6), n long")
    got = rows.select(
        "total",
        "n",
        ratio("total", "n").alias("plain"),
        rounded_ratio("total", "n", digits).alias("up"),
        rounded_ratio("total", "n", digits, half_even=True).alias("even"),
    ).collect()
    for r in got:
        if not r.n:
            assert r.plain is None and r.up is None and r.even is None
            continue
        exact = Fraction(r.total) / r.n * 10**digits
        whole, rest = divmod(exact, 1)
        up = whole + (rest >= Fraction(1, 2))
        even = whole + (rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1))
        assert r.up == float(up / Fraction(10**digits)) and r.even == float(even / Fraction(10**digits))
        assert r.plain == pytest.approx(float(r.total) / r.n, rel=1e-15)
