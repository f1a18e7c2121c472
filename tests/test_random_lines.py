"""Randomly generated dump lines and date texts: the Spark readers agree with the plain-Python model."""

import random


import dump_model as model
from swiftreply.functions import epoch_ms, strict_int, strict_long
from swiftreply.sources import dump

NAMES = ["Id", "PostTypeId", "AcceptedAnswerId", "CreationDate", "OwnerUserId", "Body", "Title", "a:b", "x.y", "z-1"]
# Made-up value fragments with the awkward parts of real dumps: entities, Id=, slashes, spaces, digits.
FRAGMENTS = ["", " ", "12", "-7", "+3", "x123", "9223372036854775808", "&amp;", "&lt;p&gt;", "Id=", "/>", " />",
             "&#xA;", "2019-05-06T07:08:09.123", "2019-13-06T07:08:09.123", "2019-05-06 07:08:09.123",
             "2019-05-06T07:08:09", "2019-02-29T00:00:00.000", "2020-02-29T23:59:59.999", "é漢🙂", "a\tb"]


def _value(rng):
    return "".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 3)))


def _line(rng):
    attrs = " ".join(f'{rng.choice(NAMES)}="{_value(rng)}"' for _ in range(rng.randint(0, 6)))
    lead = rng.choice(["", "  ", "﻿", "\t", "﻿  "])
    tag = rng.choice(["<row ", "<row ", "<row ", "<rows ", "<row/", "<posts>", ""])
    end = rng.choice([" />", "/>", " />  ", "", ' Body="cut', "/> junk", ">"])
    return f"{lead}{tag}{attrs}{end}"


def test_random_lines_match_model(spark):
    rng = random.Random(20240607)
    lines = [("random.xml", i + 1, _line(rng)) for i in range(3000)]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    for source in (dump.POSTS, dump.USERS):
        got = {r["line_no"]: (dict(r["attrs"]), r["reason"]) for r in dump.parse_lines(df, source).collect()}
        expected = {n: (a, r) for _, n, _, a, r in model.parsed(lines, source)}
        assert got == expected


def test_random_dates_and_integers_match_model(spark):
    rng = random.Random(7)
    texts = [_value(rng) for _ in range(3000)] + [f"20{rng.randint(10, 30)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
                                                  f"T{rng.randint(0, 25):02d}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d}"
                                                  f".{rng.randint(0, 999):03d}" for _ in range(3000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", epoch_ms("t").alias("ms"), strict_long("t").alias("l"), strict_int("t").alias("i")).collect()
    for r in rows:
        assert r["ms"] == model.epoch_ms(r["t"]), r["t"]
        assert r["l"] == model.as_int(r["t"]), r["t"]
        assert r["i"] == model.as_int(r["t"], 32), r["t"]
