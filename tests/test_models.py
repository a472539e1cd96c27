"""Model jobs against brute-force versions and held-out accuracy."""

from datetime import datetime, timezone

import numpy as np
import pytest
from dwell.plans import reports


def brute_force_rank(edges, damping=0.85, rounds=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(rounds):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += s[i] * w[i] / out[i]
        dangling = s[out == 0].sum()
        s = (1 - damping) / n + damping * (flow + dangling / n)
    return {node: s[idx[node]] for node in nodes}


def auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_purchase_propensity_beats_chance_on_held_out_sessions(spark, data_root):
    scored = reports.purchase_propensity(spark, f"{data_root}/sf0.01").collect()
    rows = [r for r in scored if r.heldOut]
    assert 0 < len(rows) < len(scored)
    labels = [int(r.label) for r in rows]
    assert 0 < sum(labels) < len(labels)
    assert auc(labels, [r.probability for r in rows]) > 0.6
