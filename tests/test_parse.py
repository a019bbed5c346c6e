"""Parsing of raw text: exact formats, half-away-from-zero rounding, overflow."""

from decimal import Decimal

from pyspark.sql import functions as F

from wayfare.functions.parse import parse_count, parse_date, parse_decimal, parse_timestamp

TEXTS = ["13.235", "-13.235", "999.994", "999.995", "1.2.3", "12,50", "EUR 40", "--5", " 12", "",
         None, "0", "007", "2023-02-28", "2023-02-30", "2023-6-7", "31/12/2023", "TBD",
         "2024-02-29 23:59:59", "2023-02-28 24:00:00", "2023-12-31 00:00:60", "2023-01-01  10:00:00"]


def _run(spark, fn):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    v, b = fn(F.col("t"))
    return {r.t: (r.v, r.b) for r in df.select("t", v.alias("v"), b.alias("b")).collect()}


def test_decimal(spark):
    got = _run(spark, lambda c: parse_decimal(c, 5, 2))
    assert got["13.235"] == (Decimal("13.24"), False)
    assert got["-13.235"] == (Decimal("-13.24"), False)
    assert got["999.994"] == (Decimal("999.99"), False)
    assert got["999.995"] == (None, True)
    for bad in ("1.2.3", "12,50", "EUR 40", "--5", " 12"):
        assert got[bad] == (None, True)
    assert got[""] == (None, False) and got[None] == (None, False)
    assert got["007"] == (Decimal("7.00"), False)


def test_dates(spark):
    got = _run(spark, parse_date)
    assert str(got["2023-02-28"][0]) == "2023-02-28" and got["2023-02-28"][1] is False
    for bad in ("2023-02-30", "2023-6-7", "31/12/2023", "TBD", "2024-02-29 23:59:59"):
        assert got[bad] == (None, True)
    assert got[""] == (None, False)


def test_timestamps(spark):
    got = _run(spark, parse_timestamp)
    assert str(got["2023-02-28"][0]) == "2023-02-28 00:00:00"
    assert str(got["2024-02-29 23:59:59"][0]) == "2024-02-29 23:59:59"
    for bad in ("2023-02-28 24:00:00", "2023-12-31 00:00:60", "2023-01-01  10:00:00", "2023-02-30", "TBD"):
        assert got[bad] == (None, True)
    assert got[None] == (None, False)


def test_counts(spark):
    df = spark.createDataFrame([(1,), (999,), (-999,), (1000,), (1200,), (None,)], "n int")
    v, b = parse_count(F.col("n"), 3)
    got = [(r.v, r.b) for r in df.select(v.alias("v"), b.alias("b")).collect()]
    assert got == [(Decimal(1), False), (Decimal(999), False), (Decimal(-999), False),
                   (None, True), (None, True), (None, False)]


def _expected_decimal(text, precision, scale):
    import re
    from decimal import ROUND_HALF_UP
    if text is None or text == "":
        return None, False
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None, True
    v = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal(10) ** (precision - scale):
        return None, True
    return v, False


def test_decimal_against_python_rounding(spark):
    import random
    rnd = random.Random(7)
    texts = []
    for _ in range(600):
        whole = str(rnd.randint(0, 10 ** rnd.randint(0, 7)))
        frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 5)))
        t = ("-" if rnd.random() < 0.3 else "") + whole + ("." + frac if frac else "")
        if rnd.random() < 0.1:
            t = t.replace(".", ",") if "." in t else t + " "
        texts.append(t)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for precision, scale in ((5, 2), (8, 2), (3, 0)):
        v, b = parse_decimal(F.col("t"), precision, scale)
        got = {r.t: (r.v, r.b) for r in df.select("t", v.alias("v"), b.alias("b")).collect()}
        for t in texts:
            assert got[t] == _expected_decimal(t, precision, scale), (t, precision, scale)


def test_dates_against_python_calendar(spark):
    import datetime as dt
    import random
    import re
    rnd = random.Random(11)
    texts = []
    for _ in range(600):
        y, m, d = rnd.randint(1899, 2101), rnd.randint(0, 13), rnd.randint(0, 32)
        form = rnd.random()
        if form < 0.8:
            texts.append(f"{y:04d}-{m:02d}-{d:02d}")
        elif form < 0.9:
            texts.append(f"{y}-{m}-{d}")
        else:
            texts.append(f"{d:02d}/{m:02d}/{y:04d}")

    def expected(t):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return None, True
        try:
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:])), False
        except ValueError:
            return None, True

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    v, b = parse_date(F.col("t"))
    got = {r.t: (r.v, r.b) for r in df.select("t", v.alias("v"), b.alias("b")).collect()}
    for t in texts:
        assert got[t] == expected(t), t


def test_timestamps_against_python_calendar(spark):
    import datetime as dt
    import random
    import re
    rnd = random.Random(13)
    texts = []
    for _ in range(600):
        day = f"{rnd.randint(1999, 2025):04d}-{rnd.randint(1, 12):02d}-{rnd.randint(1, 31):02d}"
        form = rnd.random()
        if form < 0.3:
            texts.append(day)
        elif form < 0.9:
            texts.append(f"{day} {rnd.randint(0, 25):02d}:{rnd.randint(0, 61):02d}:{rnd.randint(0, 61):02d}")
        else:
            texts.append(f"{day}T{rnd.randint(0, 23):02d}:00:00")

    def expected(t):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", t):
            return None, True
        try:
            parts = [int(t[:4]), int(t[5:7]), int(t[8:10])]
            if len(t) > 10:
                parts += [int(t[11:13]), int(t[14:16]), int(t[17:19])]
            return dt.datetime(*parts), False
        except ValueError:
            return None, True

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    v, b = parse_timestamp(F.col("t"))
    got = {r.t: (r.v, r.b) for r in df.select("t", v.alias("v"), b.alias("b")).collect()}
    for t in texts:
        assert got[t] == expected(t), t
