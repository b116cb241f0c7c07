"""Worked examples of moving segments, judging growth models and the risk of congestion."""

import random
from datetime import date
from fractions import Fraction

import pandas as pd
from headroom.plans import planning as PL


def moves_by_trying_all(segments, capacity):
    """Every move of every MAC domain in turn; ``segments`` maps (name, home) to the load, all at home."""
    place, moves = {key: key[1] for key in segments}, []
    while True:
        def used(at):
            return {md: Fraction(sum(load for key, load in segments.items() if at[key] == md)) / (capacity[md] * 10**6) for md in capacity}

        now, options = used(place), []
        for key, source in place.items():
            for target in capacity:
                after = used(place | {key: target})
                if target != source and now[source] > Fraction(3, 4) and after[source] < now[source] and after[target] < now[source]:
                    options.append(((-now[source], source), max(after[source], after[target]), *key, target))
        if not options:
            return moves
        (_, source), _, name, home, target = min(options)
        place[name, home] = target
        after = used(place)
        moves.append((len(moves) + 1, name, home, source, target, *map(float, (now[source], after[source], after[target]))))


def test_segments_move_as_trying_every_move_would_have_it():
    rng, longest = random.Random(8), 0
    for _ in range(60):
        capacity = {md: rng.choice([400, 500, 1000]) for md in range(1, rng.randint(2, 5))}
        segments = {(f"s{rng.randint(1, 4)}", md): rng.choice([0, 100, 150, 200, 450]) * 10**6 for md in capacity for _ in range(3)}
        capacity = {md: capacity[md] for _, md in segments}
        rows = pd.DataFrame([("c", md, name, load, float(capacity[md])) for (name, md), load in segments.items()], columns=["cmts", "mac_domain", "fwd_seg", "load", "capacity"])
        got = [row[1:] for row in PL.relieve_host(rows, 0.75).itertuples(index=False, name=None)]
        assert got == moves_by_trying_all(segments, capacity)
        longest = max(longest, len(got))
    assert longest > 2


def test_unmeasured_domains_and_those_without_capacity_take_no_part(spark):
    day = date(2026, 3, 12)
    held = [("a", 1, "s1", 500), ("a", 1, "s2", 400), ("a", 2, "s3", None), ("a", 3, "s4", 1), ("a", 4, "s5", 100), ("b", 1, "s1", 900), ("b", None, "s2", 1)]
    topology = spark.createDataFrame([(c, md, s, day) for c, md, s, _ in held + held[:2]], "cmts string, mac_domain long, fwd_seg string, received_date date")
    loads = spark.createDataFrame([(c, md, s, day, v and v * 10**6) for c, md, s, v in held], "cmts string, mac_domain long, fwd_seg string, received_date date, ds_throughput_bps_95 long")
    snapshot = spark.createDataFrame([("a", 1, 1000.0), ("a", 2, 1000.0), ("a", 3, 0.0), ("a", 4, 1000.0), ("b", 1, 1000.0)], "cmts_host_name string, cmts_md_if_index long, total_ds_capacity_mbps double")
    got = PL.segment_rebalance_plan(topology, loads, snapshot).collect()
    assert [tuple(r) for r in got] == [("a", 1, "s2", 1, 1, 4, 0.9, 0.5, 0.5)]
    assert PL.segment_rebalance_plan(topology.limit(0), loads, snapshot).count() == 0


HISTORY = "month date, cmts_host_name string, cmts_md_if_index long, peak_down_bytes long, internet_ds_bps long"
