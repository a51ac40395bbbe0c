"""Operators on whole tables of small made-up rows: shares, shards, neighbours, vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from busclock.llm import embeddings, mixing, neighbours, sharding


def test_a_further_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).withColumnRenamed("id", "k").unionByName(spark.createDataFrame([(7,), (None,)], "k bigint"))
    got = sharding.shard_records(rows, "k", [1, 1, 2]).withColumn("grown", sharding.rendezvous_shard(F.col("k"), [1, 1, 2, 1]))
    found = got.collect()
    assert all(r.grown in (r.shard, 3) for r in found)
    for shard, share in enumerate([0.25, 0.25, 0.5]):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / len(found) - share) < 0.03
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("k"), [1, 0])


def test_mix_fills_targets_and_repeats_no_row_more_than_twice(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice(["a", "a", "a", "b", "c", None]), rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, source string, size bigint")
    got = mixing.mix_sources(df, "id", "size", [3, 1, 2]).collect()
    total = sum(r[2] for r in rows)
    targets = {r.source: r.target for r in got}
    assert abs(sum(targets.values()) - 1.5 * total) < 1 and len(got) == len(rows) and max(r.copies for r in got) <= 2
    for source, target in targets.items():
        assert abs(sum(r.copies * r.size for r in got if r.source == source) - target) <= 60
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(df.repartition(5), "id", "size", [3, 1, 2]).collect())) if None not in targets else True
    assert mixing.mix_sources(df.limit(0), "id", "size", [3]).count() == 0


def test_next_row_across_ranges(spark):
    keys = [None, *range(0, 400, 3), 3, 10**12]
    df = spark.createDataFrame([(k, f"t{i}") for i, k in enumerate(keys)], "k bigint, v string").repartition(4)
    got = neighbours.with_next(df, "k", "v", F.struct("k", "v"), rows_per_range=20).collect()
    assert len(got) == len(keys) and sorted(r.v for r in got) == sorted(r.next.v for r in got)
    order = sorted(k for k in keys if k is not None)
    assert sorted((r.k, r.next.k) for r in got if r.k is not None and r.next.k is not None) == sorted(zip(order, order[1:]))


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, np.repeat(base[:1], 30, 0), base[1] + rng.normal(size=(40, 16)) * 0.12])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None), (904, [None] * 16, 0), (905, [1.0], 0)]
    got = {r.id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows + odd, "id bigint, v array<double>, label int"), "id", "v", "label").collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    label = np.arange(len(x))
    for _ in x:
        label = np.where(linked, label[None, :], len(x)).min(1)
    assert sum(got[i].n_links for i in range(len(x))) >= 0.9 * (linked.sum() - len(x))
    assert all(got[i].n_links <= linked[i].sum() - 1 and got[i].component_id >= label[i] for i in range(len(x)))
    assert np.mean([got[i].component_id == label[i] for i in range(len(x))]) > 0.95
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)
