"""Model jobs on made-up rows with a known answer: a planted return signal
must be found on held-out orders, and a perfectly seasonal, growing series
must be forecast exactly."""
from builders import clean


def test_exact_auc_matches_pairwise_counting(spark):
    import itertools
    import random

    from ledgerline.operators.metrics import auc_by

    rng = random.Random(5)
    rows = [("g1" if i % 2 else "g2", round(rng.random(), 1), int(rng.random() < 0.3))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r.g: r.auc for r in auc_by(df, "s", "y", ["g"]).collect()}
    for g in ("g1", "g2"):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0
                   for p, n in itertools.product(pos, neg))
        assert abs(got[g] - wins / (len(pos) * len(neg))) < 1e-12
