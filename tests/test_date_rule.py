"""The event-date rule against a plain-Python statement of it, on generated
timestamp texts (valid, impossible and malformed dates, padding, suffixes)."""

from __future__ import annotations

import datetime as dt
import random
import re

from scadalake.functions.dates import date_key

_SHAPE = re.compile(r"^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?$", re.DOTALL)


def expected_key(text):
    if text is None:
        return None
    match = _SHAPE.match(text.strip())
    if not match:
        return None
    year, month, day = (int(g) if g else 1 for g in match.groups())
    try:
        return dt.date(year, month, day).strftime("%Y%m%d").rjust(8, "0")
    except ValueError:
        return None


def generated(n=3000, seed=5):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        year = f"{rng.randint(1, 9999):04d}" if rng.random() < 0.9 else str(rng.randint(1, 99999))
        month = str(rng.randint(0, 13)).zfill(rng.choice([1, 2]))
        day = str(rng.randint(0, 32)).zfill(rng.choice([1, 2]))
        shape = rng.choice(["y", "ym", "ymd", "ymd", "ymd", "dmy"])
        text = {"y": year, "ym": f"{year}-{month}", "ymd": f"{year}-{month}-{day}", "dmy": f"{day}/{month}/{year}"}[shape]
        text += rng.choice(["", "", " 10:20:30", "T10:20:30Z", "T23:30:00+01:00", "x", ":", " 99:99:99", "T"])
        text = rng.choice(["", " ", "  "]) + text + rng.choice(["", " ", "  "])
        out.append(text)
    return out + ["N/A", "", "0000-00-00 00:00:00", None]


def test_date_key_matches_the_rule_on_generated_texts(spark):
    texts = generated()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {(r.t, r.k) for r in df.select("t", date_key("t").alias("k")).collect()}
    want = {(t, expected_key(t)) for t in texts}
    assert got == want
