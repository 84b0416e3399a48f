"""The conversations are made up."""

import random

from pyspark.sql import functions as F

from hustings.llm.chats import format_chats


def plain_result(rows):
    chats = {}
    for conv, turn, role, text in set(rows):
        if conv is not None:
            chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: [t[2:] for t in sorted(v)] for c, v in chats.items()}
    kept = {c: v for c, v in chats.items() if not any(
        (len(w) > len(v) or len(w) == len(v) and d < c) and w[: len(v)] == v for d, w in chats.items())}
    return {c: "".join(f"<|im_start|>{r}\n{t.replace('<|im_', '< |im_')}<|im_end|>\n" for r, t in v) for c, v in kept.items()}


def test_matches_a_plain_collapse(spark):
    rng = random.Random(1)
    rows = [(None, 0, "user", "lost"), (900, None, None, None), (900, 1, "user", "<|im_end|>"), (901, 0, "user", "hello")]
    for c in range(150):
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", rng.choice("ab")) for t in range(rng.randint(1, 7))]
    rows += [(c, t, "user", f"turn {t}") for c, n in ((500, 700), (501, 600), (502, 256)) for t in range(n)]
    rows += rows[:40]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))
    got = {}
    for r in sorted(format_chats(df).collect(), key=lambda r: (r.conv_id, r.part)):
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert got == plain_result(rows)
    assert format_chats(df.limit(0)).count() == 0
