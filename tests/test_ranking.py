"""Ranks that are put together from slices, against a plain count of better rows."""

import random

from fundscope.operators.ranking import with_rank


def test_ranks_share_ties_and_count_the_whole_group(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice("aab"), float(pick.choice([0, 0, 0, *range(-40, 40)]))) for i in range(600)]
    frame = spark.createDataFrame(rows, "id long, team string, score double")
    found = {r.id: (r.rank, r.total) for r in with_rank(frame, ["team"], ["score"]).collect()}
    assert found == {i: (1 + sum(t == team and s < score for _, t, s in rows), sum(t == team for _, t, _ in rows)) for i, team, score in rows}
    assert with_rank(frame.limit(0), ["team"], ["score"]).collect() == []
