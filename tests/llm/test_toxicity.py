"""The probability of a run's last byte against a direct count."""

import pytest

from auditlake.llm import toxicity


def test_last_bytes_back_off_to_continuation_counts(spark):
    held = {"abcde": (3, 1), "abcdf": (0, 2), "xbcde": (1, 0), "ybcde": (0, 5), "ybcdg": (1, 1), "bcdef": (2, 2)}
    counts = spark.createDataFrame([(int.from_bytes(r.encode(), "big"), *n) for r, n in held.items()],
                                   "run long, toxic long, plain long")
    got = {r["run"].to_bytes(5, "big").decode(): r["next"] for r in toxicity.continuations(counts).collect()}
    for run in held:
        after = [sum(n) for r, n in held.items() if r[:4] == run[:4]]
        continued = sum(r[1:] == run[1:] for r in held) / sum(r[1:4] == run[1:4] for r in held)
        left = toxicity.DISCOUNT * len(after) * continued
        assert got[run] == pytest.approx((sum(held[run]) - toxicity.DISCOUNT + left) / sum(after))
