import numpy as np

from halfmile.operators.rounding import compute_round_up_mask
from halfmile.plans import site_profiles
from halfmile.sources.layouts import WORKER_BREAKDOWNS
from tests.conftest import also_on_sample_tables
from tests.support.compare import assert_rows, rows_of
from tests.support.world import SIDES, matches, sum_by_key


def round_tables(*tables):
    table_ids = np.repeat(np.arange(len(tables)), [len(table) for table in tables])
    rows = [row for table in tables for row in table]
    row_ids, col_ids = np.array(
        [(i, j) for i, row in enumerate(rows) for j in range(len(row))]
    ).T
    cells = np.split(
        compute_round_up_mask(table_ids, row_ids, col_ids, np.concatenate(rows)),
        np.cumsum([t.size for t in tables]),
    )
    return [flat.reshape(table.shape) for flat, table in zip(cells, tables)]


def test_rounding_preserves_marginal_totals_and_is_independent_of_batching():
    rng = np.random.default_rng(0)
    tables = [
        rng.random(rng.integers(1, 25, 2)) ** rng.choice([1, 9]) for _ in range(300)
    ]
    tables += [
        np.full((7, 5), 0.5),
        np.full((3_000, 3), 1 / 3),
        np.zeros((2, 2)),
        np.full((4, 1), 1 - 1e-12),
    ]
    results = round_tables(*tables)
    for table, result in zip(tables, results):
        error = result - table
        assert (
            max(abs(error).max(), abs(error.sum(0)).max(), abs(error.sum(1)).max()) < 1
        )
        assert abs(error.sum()) < 0.501
    assert all(
        (round_tables(table)[0] == result).all()
        for table, result in zip(tables[::20], results[::20])
    )


def test_rounding_has_no_positional_bias():
    tables = np.random.default_rng(1).uniform(0, 0.6, (4_000, 4, 3))
    assert abs(np.mean(round_tables(*tables), axis=0) - 0.3).max() < 0.03


@also_on_sample_tables
def test_rounded_breakdowns_preserve_block_measure_and_grand_totals(spark, world):
    measures = [
        (name, breakdown)
        for breakdown, cols in WORKER_BREAKDOWNS.items()
        if breakdown != "cd"
        for name in cols
    ]
    exact = sum_by_key(
        ((piece.site, side, piece.zone, name, breakdown), row[name] * piece.proportion)
        for side in SIDES
        for piece, row in matches(world.pieces(), world.counts(side))
        for name, breakdown in measures
        if (row[name] or 0) > 0
    )
    rows = rows_of(site_profiles.site_rounded_breakdowns(spark, world.folder))
    assert sorted(row[:5] for row in rows) == sorted(exact)
    for margin, tolerance in (((2, 3), 1), ((2,), 1), ((3,), 1), ((), 0.5)):
        errors = sum_by_key(
            (tuple(row[i] for i in (0, 1, 4, *margin)), row[5] - exact[row[:5]])
            for row in rows
        )
        assert max(map(abs, errors.values())) < tolerance + 0.005


def test_rounding_is_deterministic_across_partitionings(spark, awkward, configure):
    expected = rows_of(
        site_profiles.site_rounded_breakdowns(
            spark, awkward.folder, breakdowns=("cns",)
        )
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    assert_rows(
        site_profiles.site_rounded_breakdowns(
            spark, awkward.folder, breakdowns=("cns",)
        ),
        expected,
    )
