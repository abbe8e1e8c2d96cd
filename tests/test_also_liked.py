"""Movies liked together, against a plain count over all pairs."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from ratingkit.operators import also_liked as al


def plain_lists(ratings, k):
    fans = defaultdict(set)
    for user, movie, stars in ratings:
        if stars >= 4:
            fans[movie].add(user)
    users = len(set().union(*fans.values())) if fans else 0
    lists = defaultdict(list)
    for a, b in combinations(sorted(fans), 2):
        both = len(fans[a] & fans[b])
        na, nb = len(fans[a]), len(fans[b])
        if both * users <= na * nb:
            continue
        table = [(both, na, nb), (na - both, na, users - nb), (nb - both, users - na, nb), (users - na - nb + both, users - na, users - nb)]
        score = 2 * sum(c * math.log(c * users / (r * s)) for c, r, s in table if c)
        lists[a].append((-round(score, 8), b, both))
        lists[b].append((-round(score, 8), a, both))
    return {(m, i + 1): (other, both, -score) for m, x in lists.items() for i, (score, other, both) in enumerate(sorted(x)[:k])}


@pytest.mark.parametrize("slice_size", [3, 512])
def test_lists_equal_a_plain_count(spark, monkeypatch, slice_size):
    monkeypatch.setattr(al, "SLICE", slice_size)
    monkeypatch.setattr(al, "GATHERED_PAIRS", 50)
    draw = random.Random(5)
    ratings = [(0, m, 4.5) for m in range(40)]  # one user likes everything
    ratings += [(u, m, draw.choice([1.0, 4.0, 5.0])) for u in range(1, 60) for m in draw.sample(range(40), draw.randint(1, 12))]
    found = al.also_liked(spark.createDataFrame(ratings, "user_id int, movie_id int, rating double"), 5).collect()
    expected = plain_lists(ratings, 5)
    assert {(r[0], r[1]) for r in found} == set(expected)
    for movie, position, other, both, score in found:
        assert (other, both) == expected[movie, position][:2]
        assert score == pytest.approx(expected[movie, position][2], abs=1e-7)


@pytest.mark.parametrize("heavy", [1, 3])
def test_users_who_like_much_of_the_catalog_are_not_counted_pair_by_pair(spark, monkeypatch, heavy):
    monkeypatch.setattr(al, "HEAVY_LIKES", 50)
    counted, count = [], al.count_liked_together
    monkeypatch.setattr(al, "count_liked_together", lambda likes: counted.append(likes) or count(likes))
    draw = random.Random(6)
    ratings = [(u, m, 5.0) for u in range(heavy) for m in range(300) if u == 0 or (m + u) % 3]
    ratings += [(u, m, 4.0) for u in range(10, 90) for m in draw.sample(range(300), draw.randint(1, 9))]
    found = al.also_liked(spark.createDataFrame(ratings, "user_id int, movie_id int, rating double"), 4).collect()
    expected = plain_lists(ratings, 4)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {place: row[:2] for place, row in expected.items()}
    assert counted[0].where(f"user_id < {heavy}").count() == 0


def test_short_lists_are_counted_by_many_tasks(spark, capsys):
    likes = spark.createDataFrame([(u, m) for u in range(200) for m in range(u % 5, 12)], "user_id int, movie_id int")
    al.count_liked_together(likes).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out, "a number of tasks that Spark keeps, however short the lists"


def test_no_likes_give_no_lists(spark):
    ratings = spark.createDataFrame([(1, 2, 3.0), (1, 3, 3.5)], "user_id int, movie_id int, rating double")
    assert al.also_liked(ratings, 5).count() == 0
    assert al.also_liked(ratings.limit(0), 5).count() == 0
