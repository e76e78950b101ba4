"""Near duplicates against all pairs of shingle sets."""

import random

import pytest

from ordertide.llm import near_duplicates as nd
from ordertide.llm.components import connected_components
from ordertide.session import Scratch


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((d, len(s), min(rows[j][0] for j, h in enumerate(group) if h == g)) for (d, _), s, g in zip(rows, sets, group))


def words(rng, n):
    return [rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa la mu nu xi omi pi rho".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.mark.parametrize(("block", "meeting"), [(128, 4096), (10, 4096), (10, 7)])
def test_equals_all_pairs(spark, monkeypatch, block, meeting):
    monkeypatch.setattr(nd, "BLOCK", block)
    monkeypatch.setattr(nd, "MEETING", meeting)
    rng = random.Random(7)
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "Two Words"), (904, "two words"), (905, "x" * 100_000), (906, "a b c d e")]
    line = words(rng, 30)
    for base in range(8):
        original = words(rng, rng.randrange(20, 300))
        for i in range(40):
            copy = list(original)
            for _ in range(rng.randrange(0, 2 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words(rng, 1))
            rows.append((base * 40 + i, " ".join(copy)))
    rows += [(1000 + i, " ".join(words(rng, 40) + line)) for i in range(60)]
    rows += [rows[20], (2000, rows[21][1]), (2001, rows[21][1].upper())]
    rows += [(1000, rows[40][1]), (1000, rows[90][1])]  # one id with several texts
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_shingles int").repartition(4)
    assert sorted(map(tuple, nd.near_duplicates(docs).collect())) == brute_force(rows)


def test_no_place_holds_all_sets_that_meet(spark):
    met = spark.range(-5, 3 * nd.MEETING).selectExpr("1L as shingle", "id as set_id")
    met = met.union(spark.range(3).selectExpr("2L as shingle", "id as set_id"))
    places = nd._shared_places(met).groupBy("place", "least").count().collect()
    assert sum(r["count"] for r in places if r.least == -5) == 3 * nd.MEETING + 5
    assert [r["count"] for r in places if r.least is None] == [3]
    assert max(r["count"] for r in places) < 1.1 * nd.MEETING


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 100)] + [(300, 200), (200, 250)]
    links = spark.createDataFrame(chain[::-1], "a long, b long")
    got = dict(map(tuple, connected_components(links, Scratch(spark, "t"), "c").collect()))
    assert got == {**{i: 0 for i in range(101)}, 200: 200, 250: 200, 300: 200}


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g"), (1, "A b c d e f g"), (2, "other words here and now"), (2, "other words here and now"), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 6]
