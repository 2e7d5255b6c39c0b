"""Tests comparing the generic operators with brute-force results on multi-partition inputs."""

from datetime import date, timedelta
from itertools import combinations, groupby, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import LARGE_INPUT_CONF, collect_sorted_rows, count_input_rows
from tillbook.operators import cooccurrence, edits, ordered
from tillbook.operators.as_of import join_as_of_day
from tillbook.operators.centrality import basket_page_rank
from tillbook.operators.components import connected_components
from tillbook.operators.joins import covering_range_predicate, union_all
from tillbook.operators.keys import key_counts, find_unused_ids
from tillbook.operators.multisets import find_duplicate_multisets
from tillbook.session import settings, summary_frame


@pytest.fixture(autouse=True)
def several_partitions(spark):
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "5"}):
        yield


@pytest.fixture
def history():
    """Return skewed rows where about half share one key, so that key spans multiple blocks."""
    rng = Random(1)
    keys = [3] * 6 + [0, 1, 2, 4, 5, None]
    return [
        (rng.choice(keys), position, rng.choice([1, 1, 1, 7, None]))
        for position in range(300)
    ]


def test_block_scans_match_window_functions(spark, history):
    df = summary_frame(spark, history, "key int, at int, value int")
    blocks = ordered.split_ordered_blocks(df, [F.desc("at")], ["key"])
    scanned = blocks.scan(
        total=ordered.running_sum(F.col("value")),
        peak=ordered.running_max(F.col("value")),
        before=ordered.lag_struct("value"),
        after=ordered.lead_struct("at"),
    )
    window = Window.partitionBy("key").orderBy(F.desc("at"))
    window_exprs = (
        F.sum("value"),
        F.max("value"),
        F.lag(F.struct("value")),
        F.lead(F.struct("at")),
    )
    assert len(blocks.blocks.inputFiles()) > 1
    assert collect_sorted_rows(scanned.rows) == collect_sorted_rows(
        df.select("*", *(expr.over(window) for expr in window_exprs))
    )


def test_collapses_runs_across_block_boundaries(spark, history):
    single_run = [(9, position, 1) for position in range(300)]
    df = summary_frame(spark, history + single_run, "key int, at int, value int")
    runs_df = ordered.collapse_runs(df, "key", ["at"], "value")

    expected = set()
    for key in {row[0] for row in history + single_run}:
        key_rows = (row for row in history + single_run if row[0] == key)
        starts = [next(run)[1] for _, run in groupby(key_rows, lambda row: row[2])]
        spans = enumerate(zip(starts, [*starts[1:], None]), start=1)
        expected |= {
            (key, run_number, start, end) for run_number, (start, end) in spans
        }
    assert (
        set(
            collect_sorted_rows(
                runs_df.select("key", "run_number", "at", "next_run.at")
            )
        )
        == expected
    )


def test_as_of_join_handles_varying_history_lengths(spark):
    def offset_to_date(offset):
        return None if offset is None else date(2024, 1, 1) + timedelta(offset)

    lengths = [1, 2, 3, 4, 7, 8, 9, 70]
    history = [
        (length, offset_to_date(2 * index), index)
        for length in lengths
        for index in range(length)
    ]
    lookups = list(product([*lengths, 0, None], [*range(-1, 145), None]))
    joined_df = join_as_of_day(
        summary_frame(
            spark,
            [(key, offset_to_date(offset)) for key, offset in lookups],
            "key int, day date",
        ),
        summary_frame(
            spark,
            [*history, (None, offset_to_date(0), 5)],
            "key int, day date, value int",
        ),
        key="key",
        day="day",
        value="value",
    )
    assert set(collect_sorted_rows(joined_df)) == {
        (
            key,
            offset_to_date(offset),
            min(offset // 2, key - 1) if key and offset not in (-1, None) else None,
        )
        for key, offset in lookups
    }


def test_connected_components_on_long_chains_and_large_stars(spark):
    rng = Random(2)
    chain = rng.sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(1000, 1100)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)),
        *[(500, 500), (501, 502), (502, 501)],
    ]
    components = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )

    edges_df = summary_frame(spark, [*edges, (None, 1)], "a bigint, b bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        assert (
            collect_sorted_rows(connected_components(edges_df, chunk_size=16))
            == expected
        )


@pytest.fixture
def texts():
    """Return all short strings over a small alphabet, plus long ones edited at piece boundaries."""
    words = {
        "".join(word)
        for length in (1, 2, 3, 4)
        for word in product("a😀b", repeat=length)
    }
    piece_len = edits.PIECE_LENGTH
    for length in (
        piece_len - 1,
        piece_len,
        piece_len + 1,
        2 * piece_len,
        2 * piece_len + 1,
    ):
        for base in ("a" * length, ("abcde" * piece_len)[:length]):
            for pos in (0, piece_len - 1, piece_len, piece_len + 1, length - 1, length):
                words |= {
                    base,
                    base[:pos] + base[pos + 1 :],
                    base[:pos] + "é" + base[pos:],
                }
                words.add(base[:pos] + "é" + base[pos + 1 :])
    rng = Random(3)
    scoped_texts = [
        *product("x", sorted(words)),
        *product("y", rng.sample(sorted(words), 60)),
    ]
    ids = rng.sample(range(len(scoped_texts)), len(scoped_texts))
    return [
        (*text, text_id, rng.randint(1, 9)) for text, text_id in zip(scoped_texts, ids)
    ]


def find_one_edit_pairs(texts):
    pairs = combinations(texts, 2)
    return [
        (a, b)
        for a, b in pairs
        if a[0] == b[0] and brute_force.is_one_edit_apart(a[1], b[1])
    ]


def make_text_df(spark, texts):
    return summary_frame(
        spark, texts, "scope string, text string, id bigint, weight bigint"
    )


@pytest.mark.parametrize("tiny_sections", [False, True])
def test_one_edit_neighbours_are_counted_once(spark, texts, monkeypatch, tiny_sections):
    if tiny_sections:
        monkeypatch.setattr(edits, "SECTION_LENGTHS", (edits.PIECE_LENGTH, 3))
        monkeypatch.setattr(edits, "PIECE_LENGTH", 2)
    neighbours_by_id = {}
    for left, right in find_one_edit_pairs(texts):
        neighbours_by_id.setdefault(left[2], []).append(right)
        neighbours_by_id.setdefault(right[2], []).append(left)
    expected = sorted(
        (
            text_id,
            sum(text[3] for text in neighbours),
            min(text[2] for text in neighbours),
        )
        for text_id, neighbours in neighbours_by_id.items()
    )
    assert (
        collect_sorted_rows(
            edits.one_edit_neighbours(make_text_df(spark, texts), "scope")
        )
        == expected
    )


def test_one_edit_edges_yield_same_components_as_all_pairs(spark, texts):
    ids = [text[2] for text in texts]
    pairs = {(left[2], right[2]) for left, right in find_one_edit_pairs(texts)}
    edges = collect_sorted_rows(
        edits.one_edit_edges(make_text_df(spark, texts), "scope")
    )
    assert all(edge in pairs or edge[::-1] in pairs for edge in edges)
    assert brute_force.find_connected_components(
        ids, edges
    ) == brute_force.find_connected_components(ids, pairs)


def test_long_texts_match_with_edits_at_section_boundaries(spark):
    boundary = max(edits.SECTION_LENGTHS)
    base = "".join(Random(5).choices("abcdé", k=boundary + 100))
    variants = [
        base,
        f"{base[:boundary]}x{base[boundary:]}",
        f"{base[: boundary - 1]}y{base[boundary:]}",
        base[1:-1],
    ]
    texts = [("x", text, text_id, 1) for text_id, text in enumerate(variants)]
    assert set(
        collect_sorted_rows(edits.one_edit_edges(make_text_df(spark, texts), "scope"))
    ) == {(1, 0), (2, 0)}


@pytest.fixture
def members():
    rng = Random(4)
    sizes = [1, 1, 40, 40, 25, *range(5, 15), *rng.choices([2, 3, 4], k=120)]
    random_rows = [
        (n, item)
        for n, size in enumerate(sizes)
        for item in rng.sample(range(50), size)
    ]
    frequent_pair_rows = [
        (basket, item) for basket in (900, 901, 902) for item in (70, 71)
    ]
    return [
        *random_rows,
        *frequent_pair_rows,
        (903, 71),
        (903, 72),
        (903, 72),
        *[(904, 80)] * 9,
    ]


def make_baskets(spark, members, tile_size=4):
    df = summary_frame(spark, members, "basket long, item long")
    return cooccurrence.split_baskets(df, tile_size)


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 4), (3, 1), (1, 4), (4, 64)]
)
def test_isolating_bulk_baskets_preserves_frequent_pairs(
    spark, members, min_baskets, tile_size
):
    pair_counts = brute_force.count_cooccurrences(members).items()
    expected = sorted(
        (a, b, n) for (a, b), n in pair_counts if a < b and n >= min_baskets
    )
    pairs_df = cooccurrence.frequent_pairs(
        make_baskets(spark, members, tile_size), min_baskets
    )
    assert collect_sorted_rows(pairs_df) == expected


def test_partner_counts_are_exact(spark, members):
    items = sorted(item for item, _ in brute_force.count_cooccurrences(members))
    counts_df = cooccurrence.partner_counts(make_baskets(spark, members))
    assert collect_sorted_rows(counts_df) == [
        (item, len(list(group))) for item, group in groupby(items)
    ]


def test_large_basket_is_not_expanded_into_pairs(spark):
    large_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_df = summary_frame(spark, product([1, 2], [5, 6]), "basket long, item long")
    baskets = cooccurrence.split_baskets(large_df.union(small_df))
    assert collect_sorted_rows(cooccurrence.frequent_pairs(baskets, 3)) == [(5, 6, 3)]
    assert collect_sorted_rows(
        cooccurrence.partner_counts(baskets).drop("item").distinct()
    ) == [(299_999,)]


def test_overlapping_large_baskets_are_not_expanded_into_pairs(spark):
    item_ranges = {0: (0, 50_000), 1: (0, 50_000), 2: (40_000, 70_000)}
    large_dfs = (
        spark.range(*item_ranges[n]).selectExpr(f"{n}L AS basket", "id AS item")
        for n in item_ranges
    )
    small_df = summary_frame(
        spark, [(8, 0), (8, 69_999), (9, 1), (9, 2)], "basket long, item long"
    )
    baskets = cooccurrence.split_baskets(union_all([*large_dfs, small_df]))
    counts_df = cooccurrence.partner_counts(baskets).groupBy("partner_count").count()
    assert dict(counts_df.collect()) == {
        49_999: 39_999,
        50_000: 1,
        69_999: 10_000,
        29_999: 19_999,
        30_000: 1,
    }
    assert basket_page_rank(baskets).agg(F.sum("score")).first()[0] == pytest.approx(
        1, rel=1e-3
    )


@pytest.mark.parametrize("degree_per_slice", [10**6, 30])
def test_page_rank_scores_are_within_tolerance(
    spark, members, monkeypatch, degree_per_slice
):
    monkeypatch.setattr(
        "tillbook.operators.centrality.DEGREE_PER_SLICE", degree_per_slice
    )
    scores = dict(basket_page_rank(make_baskets(spark, members)).collect())
    expected = brute_force.page_rank(brute_force.count_cooccurrences(members))
    assert scores == pytest.approx(expected, rel=1e-3)


def test_fingerprint_collisions_do_not_produce_false_duplicates(spark):
    multisets = [
        (1, 1, 2),
        (1, 2, 2),
        (2, 1, 1),
        (None, 1, 2),
        (2, 2, 1),
        (2, None, 1),
        (3, 3, 3),
    ]
    rows = [
        (multiset_id, value)
        for multiset_id, values in enumerate(multisets)
        for value in values
    ]
    df = summary_frame(spark, rows, "id long, value int")
    duplicates_df = find_duplicate_multisets(df, "id", ["value"], fingerprint_bits=1)
    assert collect_sorted_rows(duplicates_df) == [(2, 0, 3), (4, 1, 3), (5, 3, 3)]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_distinct_keys_are_counted_exactly(spark, kind):
    ids = [*range(-130, 130), -(2**63), 2**63 - 1, 2**40, 2**40 + 32]
    df = summary_frame(spark, zip([*ids, -1, 63, 63, None]), "id long")
    counts_df = key_counts(df.select(F.col("id").cast(kind)), "id")
    assert collect_sorted_rows(counts_df) == [(len(ids) + 4, len(ids))]


@pytest.mark.parametrize("ids", [[], [3, 9], [0, 2**63 - 1], [-(2**63), 5, 2**63 - 3]])
def test_unused_ids_avoid_existing_ids_and_fit_in_int64(spark, ids):
    unused_ids = find_unused_ids(summary_frame(spark, zip(ids), "id long"), "id", 1000)
    assert len(unused_ids) == 1000 and not any(
        existing_id in unused_ids for existing_id in ids
    )
    assert -(2**63) <= unused_ids[0] and unused_ids[-1] < 2**63


def test_row_numbers_are_consecutive_across_blocks(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id", "if(id % 3 = 0, 0, id % 7) AS key")
    with settings(spark, LARGE_INPUT_CONF):
        numbered_rows = (
            ordered.with_row_number(df, ["key", "id"], "number")
            .orderBy("key", "id")
            .collect()
        )
    assert [row.number for row in numbered_rows] == list(range(1, 1001))


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [-(2**63), None, 3, 2**63 - 1],
        range(0, 10**6, 997),
        range(0, 10**6, 8000),
    ],
)
def test_covering_ranges_include_all_keys(spark, keys):
    df = summary_frame(spark, zip(keys), "id long")
    assert df.where(covering_range_predicate(df, "id")).count() == len(keys)


def test_outlier_keys_do_not_widen_covering_ranges(spark):
    df = summary_frame(
        spark, zip([*range(90_000, 91_000), 5, 40_000, 2**62]), "id long"
    )
    assert (
        spark.range(100_000).where(covering_range_predicate(df, "id")).count() == 1002
    )


@pytest.mark.parametrize(
    "key", ["id", "id DIV 3 + 700000", "-id", "nullif(id % 9, 0)", "hash(id)"]
)
def test_covering_ranges_scan_input_once(spark, key):
    df = spark.range(0, 20_000, 1, 4).selectExpr(f"{key} AS key")
    assert (
        count_input_rows(spark, lambda: covering_range_predicate(df, "key")) == 20_000
    )


@pytest.mark.parametrize("start", [10**15, -(2**63), 2**63 - 100_001])
def test_covering_ranges_stay_selective_for_large_magnitude_keys(spark, start):
    keys = [
        None,
        *range(200),
        *(start + offset for offset in (5, 5, 6, 40_000, 99_999)),
    ]
    df = summary_frame(spark, zip(keys), "id long")
    predicate = covering_range_predicate(df, "id")
    assert df.where(predicate).count() == len(keys)
    assert spark.range(start, start + 100_000).where(predicate).count() == 4
