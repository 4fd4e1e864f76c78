"""Key-level compaction of a mixed feed, and the choice among copies of a position."""

from __future__ import annotations

import hashlib
import json
import random

from changeflow.operators.decode import decode_changes
from changeflow.operators.feed_keys import KeyRule, compact_keys, key_changes
from changeflow.sources import feed as feeds
from tests.feedrows import envelope, feed
from tests.test_decode import SPEC

RULES = (KeyRule("shop", "t", ("id",)), KeyRule("shop", "log", ()))


def test_same_time_copies_resolve_by_digest_whatever_the_partitioning(spark):
    a = envelope("c", after={"id": 1, "name": "a"})
    b = envelope("c", after={"id": 1, "name": "b"})
    expected = min([a, b], key=lambda t: hashlib.sha256(t.encode()).hexdigest())
    rows = [(7, a, 30), (7, b, 30), (7, envelope("c", after={"id": 1, "name": "late"}), 31)]
    names = set()
    for parts in (1, 3, 5):
        df = feed(spark, rows).repartition(parts)
        names |= {r.name for r in decode_changes(df, SPEC).collect()}
    assert names == {json.loads(expected)["after"]["name"]}


def _model(records):
    """Sequential model: records (seq, db, table, op, before_id, after_id), one per position."""
    state, keyless = {}, []
    for seq, db, table, op, before, after in sorted(records):
        if table == "log":
            keyless.append((db, table, None, "DELETE" if op == "d" else "UPSERT", seq))
            continue
        if op in ("r", "c", "u"):
            if op == "u" and before is not None and before != after:
                state[(db, table, str(before))] = ("DELETE", seq)
            state[(db, table, str(after))] = ("UPSERT", seq)
        else:
            state[(db, table, str(before))] = ("DELETE", seq)
    keyed = [(k[0], k[1], k[2], op, seq) for k, (op, seq) in state.items()]
    return sorted(keyed + keyless, key=str)


def _image(key, seq):
    return None if key is None else {"id": key, "name": f"n{seq}"}


def test_compact_keys_equals_a_sequential_model(spark):
    rnd = random.Random(11)
    records, rows = [], []
    for seq in range(1, 400):
        table = "log" if rnd.random() < 0.2 else "t"
        op = rnd.choice("rcud")
        before = rnd.randint(1, 12) if op in "ud" else None
        after = (before if rnd.random() < 0.7 else rnd.randint(1, 12)) if op == "u" else rnd.randint(1, 12)
        if op == "d":
            after = None
        records.append((seq, "shop", table, op, before, after))
        rows.append((seq, envelope(op, before=_image(before, seq), after=_image(after, seq), table=table), seq,
                     "shop", table))
    # Redelivered copies land later and count once.
    rows += [r[:2] + (r[2] + 1000,) + r[3:] for r in rows[::7]]
    got = sorted(((r.src_db, r.src_table, r.pk, r.last_op, r.log_seq)
                  for r in compact_keys(key_changes(feed(spark, rows).repartition(4), RULES)).collect()), key=str)
    assert got == _model(records)


def test_keys_of_a_large_feed_are_read_in_parts_of_limited_size(spark, monkeypatch):
    rows = [(i, envelope("c", after={"id": i}), i + copy) for i in range(400) for copy in (0, 1)]
    landed = feed(spark, rows).coalesce(1)
    monkeypatch.setattr(feeds, "PART_BYTES", sum(len(r[1]) for r in rows) // 20)
    found = key_changes(landed, RULES)
    assert found.rdd.getNumPartitions() > 20
    assert max(found.rdd.glom().map(len).collect()) < 80
    assert sorted((r.log_seq, r.pk) for r in found.collect()) == [(i, str(i)) for i in range(400)]
