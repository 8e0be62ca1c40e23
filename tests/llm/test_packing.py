"""Test that each token is packed once and the genetic algorithm beats best-fit decreasing."""

import random
from collections import Counter

import numpy as np
import pytest

from staylift.errors import InputError
from staylift.frames import create_small_df
from staylift.llm.genetic_packing import (
    EvolutionSettings,
    Plan,
    pack_best_fit,
    crossover,
    evolve_plan,
)
from staylift.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

FAST_EVOLUTION = EvolutionSettings(islands=2, population=3, epochs=2, children=5)
PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_piece_lengths(plan: Plan) -> Counter:
    return Counter(length for lengths in plan.elements() for length in lengths)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_on_counts_matches_per_item_best_fit(seed):
    lengths = random.Random(seed).choices(range(1, 41), k=400)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in bin_loads if load + length <= 50]
        if feasible_loads:
            bin_loads.remove(max(feasible_loads))
        bin_loads.append(max(feasible_loads, default=0) + length)
    assert sorted(
        map(sum, pack_best_fit(Plan(), Counter(lengths), 50).elements())
    ) == sorted(bin_loads)


def test_crossover_preserves_items_and_inherits_well_filled_bins():
    rng = random.Random(0)
    length_pairs = [(rng.randint(38, 48), rng.randint(26, 30)) for _ in range(90)]
    optimal_plan = Plan(
        tuple(sorted((a, b, 100 - a - b), reverse=True)) for a, b in length_pairs
    )
    best_plan = pack_best_fit(Plan(), count_piece_lengths(optimal_plan), 100)
    assert best_plan.total() > 95
    for _ in range(60):
        child = crossover(best_plan, optimal_plan, 100, rng)
        assert (
            count_piece_lengths(child) == count_piece_lengths(optimal_plan)
            and max(map(sum, child)) <= 100
        )
        best_plan = min(child, best_plan, key=Plan.total)
    assert best_plan.total() <= 93


def test_island_model_beats_best_fit_decreasing_on_a_trillion_items(spark):
    rng = random.Random(0)
    length_counts = {length: rng.randrange(10**10, 10**11) for length in range(20, 46)}
    plan = evolve_plan(spark, length_counts, 100, FAST_EVOLUTION)
    assert plan.total() < 0.97 * pack_best_fit(Plan(), length_counts, 100).total()
    for length, count in length_counts.items():
        assert (
            sum(lengths.count(length) * num_bins for lengths, num_bins in plan.items())
            == count
        )
    assert plan == evolve_plan(
        spark, dict(reversed(length_counts.items())), 100, FAST_EVOLUTION
    )


def test_sequences_contain_each_token_exactly_once(spark, vocabulary, tokenizer):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (n, make_random_text(rng, rng.randint(1, 200))) for n in range(150)
    ]
    rows += [(1000 + n, " a" * (254 + n)) for n in range(3)]
    rows += [(n, "same") for n in range(200, 300)]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 2], "<u4")
        stops = range(len(ids), 0, -256)[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes())
            )

    chunks_df = add_conflicting_columns(
        tokenize_and_chunk(documents(spark, rows), vocabulary, 256, 2)
    )
    packed_df = pack_chunks(chunks_df, 256, FAST_EVOLUTION)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) <= 4 * 256
    assert len(sequences) <= sum(chunk[3] for chunk in expected) / 256 + 3


def test_pack_chunks_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_chunks(create_small_df(spark, [], PIECES_SCHEMA), 8).isEmpty()
    with pytest.raises(InputError, match="3 pieces"):
        pack_chunks(
            create_small_df(spark, [(1, 0, n) for n in (0, 8, 9, None)], PIECES_SCHEMA),
            8,
        )
