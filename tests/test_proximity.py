from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, assert_same_table, run_duckdb_sql
from tests.odd_tables import write_empty_tables
from tests.rows import (
    PLACES,
    march_timestamp,
    make_event,
    create_df,
    write_parquet_file,
)
from tremorlake.cli import get_builtin_queries
from tremorlake.limits import BLOCK_ROWS
from tremorlake.operators.proximity import Blocks, Preference, Reach
from tremorlake.operators.proximity.in_task import (
    aggregate_matches,
    find_best_matches,
    build_kd_tree,
)
from tremorlake.plans import seismicity
from tremorlake.plans.clusters import find_density_hotspots, event_sequences
from tremorlake.plans.geocoding import find_nearest_places, reverse_geocode
from tremorlake.queries import sql
from tremorlake.schemas import GAZETTEER, RAW

_COLUMNS = ("x", "y", "t", "mag", "net")
# Use low-cardinality values so that ties and exact boundary cases occur frequently.
_POINTS = st.lists(
    st.tuples(*[st.integers(-4, 4).map(float)] * len(_COLUMNS)), min_size=1, max_size=80
)
_REACHES = st.sampled_from(
    [
        Reach(("x", "y")),
        Reach(("x", "y"), 3, between=("t",), above=("mag",)),
        Reach(("x", "y"), 5, unlike=("net",)),
    ]
)
_PREFERENCES = st.builds(
    Preference,
    st.just(("row",)),
    st.sampled_from([(), ("t",), ("x", "y")]),
    st.integers(1, 3),
)
_WIDTHS = {"x": 3, "y": 3, "t": 0}


def to_column_arrays(points) -> dict[str, np.ndarray]:
    columns = dict(zip(_COLUMNS, np.array(points).T))
    return {
        **columns,
        "tile": np.zeros(len(points), int),
        "t_from": columns["t"] - 3,
        "t_to": columns["t"] - 1,
    }


def find_neighbors_by_brute_force(rows, probe, criteria: Reach) -> list[int]:
    return [
        i
        for i, (x, y, t, mag, net) in enumerate(rows)
        if math.dist((x, y), probe[:2]) <= criteria.radius
        and (not criteria.between or 1 <= probe[2] - t <= 3)
        and (not criteria.above or mag > probe[3])
        and (not criteria.unlike or net != probe[4])
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(_POINTS, _POINTS, _REACHES, _PREFERENCES)
def test_best_matches_in_block_equal_brute_force(rows, probes, criteria, preference):
    def compute_cost(row_idx: int, probe: tuple) -> float:
        return sum(
            (rows[row_idx][axis] - probe[axis]) ** 2
            for axis in map(_COLUMNS.index, preference.closest_in)
        )

    block = pa.table({"row": range(len(rows))})
    tree = build_kd_tree(to_column_arrays(rows), _WIDTHS)
    actual = find_best_matches(
        block,
        to_column_arrays(rows),
        tree,
        to_column_arrays(probes),
        criteria,
        preference,
    ).to_pylist()
    for probe, matches in zip(probes, actual, strict=True):
        ranked = sorted(
            (compute_cost(i, probe), i)
            for i in find_neighbors_by_brute_force(rows, probe, criteria)
        )
        assert [(match["cost"], match["row"]) for match in matches] == ranked[
            : preference.count
        ]


@settings(deadline=None, database=None)
@given(_POINTS, _POINTS, _REACHES)
def test_match_aggregates_in_block_equal_brute_force(rows, probes, criteria):
    tree = build_kd_tree(
        to_column_arrays(rows) | {"weight": np.arange(len(rows), dtype=float)},
        _WIDTHS,
        sums=["weight"],
    )
    actual = aggregate_matches(
        tree, to_column_arrays(probes), criteria, sums=["weight"], peaks=["mag"]
    )
    for i, probe in enumerate(probes):
        matches = find_neighbors_by_brute_force(rows, probe, criteria)
        max_mag = max((rows[row_idx][3] for row_idx in matches), default=-math.inf)
        assert [actual[name][i] for name in ("partners", "weight", "mag")] == [
            len(matches),
            sum(matches),
            max_mag,
        ]


def generate_event_swarm(num_events: int, spread: float, hours: float) -> list[dict]:
    rng = random.Random(num_events)
    return [
        make_event(
            f"e{i}",
            march_timestamp(1, rng.uniform(0, hours)),
            latitude=36 + rng.gauss(0, spread),
            longitude=-119 + rng.gauss(0, spread),
            mag=round(rng.uniform(0, 7), 1),
            net=rng.choice("aaab"),
        )
        for i in range(num_events)
    ]


@pytest.mark.parametrize(
    "name", ["trigger_chains", "cross_network_twins", "aftershock_assignment"]
)
@pytest.mark.parametrize(
    "few_blocks", [0, 1000], ids=["likeliest block first", "all blocks in reach"]
)
def test_diffuse_swarm_matches_sql_with_multilevel_block_index(
    spark, configure, monkeypatch, tmp_path, name, few_blocks
):
    monkeypatch.setattr("tremorlake.operators.proximity.best._FEW_BLOCKS", few_blocks)
    configure(BLOCK_ROWS.key, 8)
    write_empty_tables(tmp_path)
    write_parquet_file(
        tmp_path / f"{RAW.name}.parquet",
        RAW,
        generate_event_swarm(700, spread=0.4, hours=3),
    )
    assert_same_table(
        get_builtin_queries()[name](spark, str(tmp_path)),
        run_duckdb_sql(sql.load_statements()[name], tmp_path),
    )


def all_followers(events):
    return seismicity.count_following_events(events, events)


@pytest.mark.parametrize(
    ("relate", "hours", "blocks_visited"),
    [
        (all_followers, 0, 1.5),
        (all_followers, 0.004, 1.5),
        (seismicity.cross_network_twins, 0.004, 1.5),
        # When timestamps tie, blocks are probed in order of minimum ID, and only one ID in four is in the rarer network.
        (seismicity.cross_network_twins, 0, 4),
    ],
)
def test_dense_swarm_search_probes_few_blocks_per_event(
    spark, configure, monkeypatch, relate, hours, blocks_visited
):
    probe_counts, original_search = [], Blocks.search

    def search_spy(blocks, routes, *args):
        probe_counts.append(routes.count())
        return original_search(blocks, routes, *args)

    monkeypatch.setattr(Blocks, "search", search_spy)
    configure(BLOCK_ROWS.key, 50)
    assert (
        relate(
            create_df(spark, RAW, generate_event_swarm(2000, spread=0.001, hours=hours))
        ).count()
        == 2000
    )
    assert sum(probe_counts) < blocks_visited * 2000


@pytest.mark.parametrize(("bridge_km", "sequences"), [(9.99, 1), (10.01, 2)])
@pytest.mark.parametrize("crowd", [3, 50])
def test_clusters_merge_only_when_closest_pair_is_within_radius(
    spark, bridge_km, sequences, crowd
):
    def make_events_at(
        name: str, north_km: float, east_km: float, minutes
    ) -> list[dict]:
        position = {
            "latitude": math.degrees(north_km / 6371),
            "longitude": math.degrees(east_km / 6371),
        }
        return [
            make_event(
                f"{name} {minute}",
                march_timestamp(1) + timedelta(minutes=minute),
                **position,
            )
            for minute in minutes
        ]

    events = [
        *make_events_at("west", 0.5, 1.0, range(crowd)),
        *make_events_at("west bridge", 0.5, 5.0, [1]),
        *make_events_at("east", 0.5, 16.5, range(crowd)),
        *make_events_at("east bridge", 0.5, 5.0 + bridge_km, [1]),
        *make_events_at("east decoy", 5.0, 14.5, [1]),
    ]
    actual = event_sequences(create_df(spark, RAW, events)).collect()
    assert (
        len(actual) == len(events)
        and len({row.sequence_id for row in actual}) == sequences
    )


def test_hotspots_merge_diagonally_and_across_antimeridian(spark):
    dense_points = (
        [(0.1, 179.9)] * 5
        + [(0.3, 180.0)] * 6
        + [(0.6, -179.6)] * 5
        + [(40.0, 0.0)] * 5
    )
    points = dense_points + [(-50.0, float(lon)) for lon in range(12)]
    events = [
        make_event(str(i), march_timestamp(1), latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(points)
    ]
    assert_same_rows(
        find_density_hotspots(create_df(spark, RAW, events)),
        [(1, -720, 3, 16, 2.5), (160, 0, 1, 5, 2.5)],
    )


def test_reverse_geocode_preserves_events_with_empty_gazetteer(spark):
    geocoded_df = reverse_geocode(
        create_df(spark, RAW, [make_event("a", march_timestamp(1))]),
        create_df(spark, GAZETTEER, []),
    )
    actual_df = geocoded_df.select(
        "id", "place_id", "region", "country", "distance_deg"
    )
    assert_same_rows(actual_df, [("a", None, "unknown", "unknown", None)])


def test_only_great_circle_distance_wraps_at_antimeridian(spark):
    events_df = create_df(
        spark,
        RAW,
        [make_event("a", march_timestamp(1), latitude=-17.0, longitude=-179.5)],
    )
    gazetteer_df = create_df(
        spark, GAZETTEER, [place for place in PLACES if place["cc"] in ("FJ", "TO")]
    )
    assert reverse_geocode(events_df, gazetteer_df).first().country == "TO"
    assert_same_rows(
        find_nearest_places(events_df, gazetteer_df).select("place_rank", "place_id"),
        [(1, 5), (2, 6)],
    )
