"""Totals that blocks get back for their keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quill.llm import blocks, language_model


def test_totals_beyond_32_bits_are_whole():
    keys = np.array([5 << 16, 9 << 16], np.uint64)
    asked, orders = [], []
    for block, counts in enumerate([[3_000_000_000, 1], [4_000_000_000, 2]]):
        rows, order = blocks.pack_keys(keys, np.array(counts), 1)
        asked.append(blocks.packed_table([p for p, _ in rows], [block], [d for _, d in rows]))
        orders.append(order)
    answers = blocks.total_counts(pa.concat_tables(asked))
    for block, order in enumerate(orders):
        assert blocks.answers_in_order(answers.slice(block, 1), order).tolist() == [7_000_000_000, 3]


def test_language_model_has_a_level_for_every_total():
    levels = language_model._level(np.array([0.0, 1.0, 7e9, 2.0**53]))
    assert len(set(levels.tolist())) == 4 and levels.max() < language_model.BUCKETS
