"""Fuzzy joins against scoring every pair by the definition. All names and typos are made up for the tests."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from cratehouse.matching import fuzzy_join, grams, signatures, tiles
from cratehouse.matching.clusters import recording_clusters
from cratehouse.matching.scoring import score_pairs, subsequence_lengths
from cratehouse.queries import linkage
from cratehouse.queries.layers import WITH_MATCHED_SQL, WITH_TRACKS_SQL
from cratehouse.queries.popularity import (
    RECORDING_CODES_SQL,
    SONG_KEY_SQL,
    VALID_ISRC_SQL,
)
from cratehouse.runtime import create_local_df
from cratehouse.schemas import INT, TEXT, schema
from tests.support import (
    LARGE_DATA_SETTINGS,
    recorded_stages,
    collect_sorted_rows,
    run_sql,
    settings,
    tracks,
)

RECORDS_SCHEMA = schema(id=INT, words=ArrayType(TEXT), measure=INT)


def reference_lcs_length(left, right):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        previous = lengths[:]
        for j, right_char in enumerate(right):
            lengths[j + 1] = (
                previous[j] + 1
                if left_char == right_char
                else max(lengths[j], previous[j + 1])
            )
    return lengths[-1]


def reference_token_set_ratio(left_tokens, right_tokens, score_cutoff=0):
    shared = sorted(set(left_tokens) & set(right_tokens))
    c, a, b = (
        " ".join(shared + sorted(set(tokens) - set(shared)))
        for tokens in ((), left_tokens, right_tokens)
    )

    def ratio(left, right):
        scale = 200 / (len(left) + len(right))
        if scale * min(len(left), len(right)) < score_cutoff - 1:
            return 0
        if scale * (Counter(left) & Counter(right)).total() < score_cutoff - 1:
            return 0
        return 200 * reference_lcs_length(left, right) / (len(left) + len(right))

    return max(ratio(c, a), ratio(c, b), ratio(a, b))


def find_qualifying_pairs(probes, index, max_gap):
    """Return {probe_id: {match_id: (score, gap)}} for all qualifying pairs, omitting unmatched probes."""
    index = sorted(index, key=lambda record: record[2])
    measures = [measure for *_, measure in index]
    matches = {}
    for probe_id, words, measure in probes:
        candidates = index[
            bisect_left(measures, measure - max_gap) : bisect_right(
                measures, measure + max_gap
            )
        ]
        for match_id, match_words, match_measure in candidates:
            if (score := reference_token_set_ratio(words, match_words, 90)) >= 90:
                matches.setdefault(probe_id, {})[match_id] = (
                    score,
                    abs(measure - match_measure),
                )
    return matches


def assert_best_matches(matches, expected):
    """Assert that every match is valid and every matchable probe gets exactly one top-scoring match."""
    assert expected and len({probe_id for probe_id, *_ in matches}) == len(matches)
    n_best = 0
    for probe_id, match_id, *metrics in matches:
        assert metrics == pytest.approx(expected[probe_id][match_id][: len(metrics)])
        n_best += expected[probe_id][match_id][0] == max(expected[probe_id].values())[0]
    assert n_best == len(expected)


def test_bit_parallel_lcs_matches_reference():
    rng = Random(0)
    pairs = [
        ["".join(rng.choices("ab é", k=rng.randrange(200))) for _ in range(2)]
        for _ in range(300)
    ]
    pairs += [["a" * 128, "a" * 130], ["a" * 64 + "b" * 64 + "c", "cba"], ["", ""]]
    actual = subsequence_lengths(*map(pa.array, zip(*pairs)))
    assert actual.to_pylist() == [reference_lcs_length(*pair) for pair in pairs]


@pytest.mark.parametrize("min_score", [0, 70, 90])
def test_scores_match_reference_token_set_ratio(spark, min_score):
    rng = Random(1)
    vocabulary = [
        "a",
        "ab",
        "abc",
        "ba",
        "glow",
        "glows",
        "tide",
        "tied",
        "harbourside",
    ]
    pairs = [
        [sorted(rng.sample(vocabulary, rng.randint(1, 5))) for _ in range(2)]
        for _ in range(500)
    ]
    pairs_df = create_local_df(
        spark, pairs, schema(one=ArrayType(TEXT), other=ArrayType(TEXT))
    )
    expected = sorted(
        (*pair, reference_token_set_ratio(*pair))
        for pair in pairs
        if reference_token_set_ratio(*pair) >= min_score
    )
    assert (
        collect_sorted_rows(score_pairs(pairs_df, "one", "other", min_score))
        == expected
    )


def generate_songs(n, seed=2):
    """Return (probes, index). One artist has a third of the index; probes are noisy copies of every fourth song."""
    rng = Random(seed)

    def random_word():
        return "".join(
            rng.choice("bdklmrst") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )

    def add_noise(words):
        words, i = list(words), rng.randrange(len(words))
        offset = rng.randrange(len(words[i]))
        typo = (
            words[i][:offset]
            + rng.choice(["", "x", "x" + words[i][offset]])
            + words[i][offset + 1 :]
        )
        words[i] = rng.choice([typo, typo, words[i], words[i], random_word()])
        return sorted({*words, *rng.choice([[], [], [], ["radio", "edit"]])})

    artists = [[random_word(), random_word()] for _ in range(40)] + [
        ["grand", "harbour", "orchestra"]
    ] * 20
    title_words = [random_word() for _ in range(300)]
    songs = [
        sorted({*rng.choice(artists), *rng.sample(title_words, rng.randint(1, 3))})
        for _ in range(n)
    ]
    index = [(song_id, words, rng.randrange(40)) for song_id, words in enumerate(songs)]
    return [
        (song_id, add_noise(words), measure + rng.randint(-4, 4))
        for song_id, words, measure in index[::4]
    ], index


@pytest.mark.parametrize("rare_up_to", [0, 10, 2000])
def test_finds_all_best_matches_at_any_rare_word_threshold(
    spark, monkeypatch, rare_up_to
):
    monkeypatch.setattr(grams, "RECORDS_PER_SALT", 100)
    probes, index = generate_songs(1600)
    # Cover typos in all rare words, in all words, and in words too short to retain an intact n-gram.
    edge_cases = {
        "grand harbour orchestra midnigt harbor": "grand harbour orchestra midnight harbours",
        "midnigt harbor lihts": "midnight harbour lights",
        "a b c d e f g h": "a b c d e f g hx",
    }
    for song_id, pair in enumerate(edge_cases.items(), start=len(index)):
        for side, text in zip((probes, index), pair):
            side.append((song_id, sorted(text.split()), 0))
    dfs = [
        create_local_df(spark, records, RECORDS_SCHEMA) for records in (probes, index)
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        matches = fuzzy_join.find_best_matches(
            *dfs, rare_up_to=rare_up_to, max_gap=3
        ).collect()
    assert_best_matches(matches, find_qualifying_pairs(probes, index, 3))


@pytest.mark.parametrize("long_side", ["probes", "index"])
def test_finds_containment_matches_in_both_directions(spark, long_side):
    vocabulary = [f"w{i:03d}" for i in range(300)]
    short = [(0, vocabulary[::100], 0), (1, [*vocabulary[:11], "z" * 40], 1)]
    long = [(0, vocabulary, 0), (1, ["a", "b", "c", *vocabulary[:11]], 1)]
    dfs = [
        create_local_df(spark, side, RECORDS_SCHEMA)
        for side in ((long, short) if long_side == "probes" else (short, long))
    ]
    assert collect_sorted_rows(fuzzy_join.find_best_matches(*dfs, rare_up_to=0)) == [
        (0, 0, 100.0, 0),
        (1, 1, 10800 / 114, 0),
    ]


def test_artist_skew_does_not_cause_quadratic_candidate_count(spark, monkeypatch):
    candidate_counts = []

    def score_pairs_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return score_pairs(pairs_df, *args)

    monkeypatch.setattr(fuzzy_join, "score_pairs", score_pairs_spy)
    probes, index = generate_songs(24_000)
    dfs = [
        create_local_df(spark, records, RECORDS_SCHEMA).withColumn("measure", lit(0))
        for records in (probes, index)
    ]
    fuzzy_join.find_best_matches(*dfs, rare_up_to=10)
    n_hot_artist_pairs = len(probes) / 3 * len(index) / 3
    assert sum(candidate_counts) < n_hot_artist_pairs / 50


def test_records_are_not_shuffled_per_word_or_ngram(spark):
    probes, index = generate_songs(4000)
    dfs = [
        create_local_df(spark, records, RECORDS_SCHEMA) for records in (probes, index)
    ]
    with settings(spark, LARGE_DATA_SETTINGS), recorded_stages(spark) as stages:
        assert fuzzy_join.find_best_matches(*dfs, max_gap=3).collect()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * (
        len(probes) + len(index)
    )


def test_tiling_and_probe_partitioning_preserve_matches_and_tie_breaks(
    spark, monkeypatch
):
    monkeypatch.setattr(grams, "RECORDS_PER_SALT", 150)
    monkeypatch.setattr(signatures, "RECORDS_PER_SALT", 150)
    monkeypatch.setattr(tiles, "PROBES_PER_TASK", 60)
    # Give half of the records the same measure so it spans several tiles, then add duplicates to create ties.
    probes, index = (
        [(key, words, max(measure, 20) - 25) for key, words, measure in side]
        for side in generate_songs(600)
    )
    index += [
        (-key - 1, words, measure + key % 3) for key, words, measure in index[:200]
    ]
    expected = {
        probe_id: min(
            (-score, gap, match_id) for match_id, (score, gap) in candidates.items()
        )
        for probe_id, candidates in find_qualifying_pairs(probes, index, 3).items()
    }
    matches_df = fuzzy_join.find_best_matches(
        *[create_local_df(spark, side, RECORDS_SCHEMA) for side in (probes, index)],
        max_gap=3,
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (probe_id, match_id, -score, gap)
        for probe_id, (score, gap, match_id) in expected.items()
    )


@pytest.mark.parametrize("min_score", [50, 75, 90, 100])
def test_mask_and_signature_filters_have_no_false_negatives(min_score):
    rng = Random(3)

    def random_words():
        return sorted(
            {
                "".join(rng.choices("abé", k=rng.randint(1, 4)))
                for _ in range(rng.randint(1, 4))
            }
        )

    left, right = ([random_words() for _ in range(80)] for _ in range(2))
    texts = [pa.array(map(" ".join, side)) for side in (left, right)]
    actual = {}
    for batch in [
        *signatures.contained_texts(*texts, min_score, 10),
        *grams.alike_texts(*texts, min_score),
    ]:
        for i, j, score in zip(*batch):
            actual[i, j] = max(score, actual.get((i, j), 0))
    scores = {
        (i, j): reference_token_set_ratio(a, b)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
    }
    assert actual == {
        pair: score for pair, score in scores.items() if score >= min_score
    }


def expected_song_matches(folder):
    def load_songs(sql):
        rows = run_sql(
            f"SELECT id, {SONG_KEY_SQL}, duration_ms FROM ({sql})", folder
        ).fetchall()
        return [
            (key, song.replace("/", " ").split(), ms)
            for key, song, ms in rows
            if song and ms is not None
        ]

    entries = load_songs(
        "SELECT *, entry_id AS id, artists[1] AS artist_name, title AS track_name FROM second_catalog"
    )
    return find_qualifying_pairs(
        entries,
        load_songs(f"{WITH_TRACKS_SQL} SELECT *, track_id AS id FROM tracks"),
        3000,
    )


EXACT_LINKS_SQL = f"""{WITH_TRACKS_SQL},
entries AS (SELECT entry_id, track_id AS own_id, {VALID_ISRC_SQL} AS code FROM second_catalog),
coded AS (FROM tracks JOIN ({RECORDING_CODES_SQL}) USING (track_id))
SELECT DISTINCT ON (entry_id) entry_id, track_id, method FROM (
    SELECT entry_id, own_id, track_id, 'isrc' AS method FROM entries JOIN coded ON code = isrc
    UNION ALL SELECT entry_id, own_id, track_id, 'track_id' FROM entries JOIN tracks ON own_id = track_id
)
ORDER BY entry_id, method, track_id IS DISTINCT FROM own_id, track_id"""


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_dir"])
def test_fuzzy_match_and_cascade_link_entries_to_best_tracks(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    expected = expected_song_matches(folder)
    assert_best_matches(linkage.fuzzy_track_match(spark, folder).collect(), expected)

    links = collect_sorted_rows(linkage.match_cascade(spark, folder))
    assert [link[:1] for link in links] == sorted(
        run_sql("SELECT entry_id FROM second_catalog", folder).fetchall()
    )
    exact_links = sorted(run_sql(EXACT_LINKS_SQL, folder).fetchall())
    assert [link for link in links if link[2] in ("isrc", "track_id")] == exact_links
    assert all(
        (track_id is None) == (method == "no_match") for _, track_id, method in links
    )
    for entry_id, *_ in exact_links:
        expected.pop(entry_id, None)
    assert_best_matches([link[:2] for link in links if link[2] == "fuzzy"], expected)


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_dir"])
def test_fuzzy_match_links_unmatched_artists_to_best_lookup_keys(
    spark, request, inputs
):
    folder = request.getfixturevalue(inputs)
    countries = dict(
        run_sql(
            f"{WITH_MATCHED_SQL} SELECT artist_key, country FROM origins", folder
        ).fetchall()
    )
    artist_keys = {
        key
        for (key,) in run_sql(
            f"{WITH_TRACKS_SQL} SELECT artist_key FROM tracks", folder
        ).fetchall()
    }
    sides = [
        [(key, key.split(), 0) for key in side if key]
        for side in (artist_keys - set(countries), countries)
    ]
    matches = linkage.fuzzy_artist_match(spark, folder).collect()
    assert_best_matches(
        [match[:3] for match in matches], find_qualifying_pairs(*sides, 0)
    )
    assert all(match.country == countries[match.lookup_key] for match in matches)


def test_recordings_cluster_transitively_by_duration_and_isrc(spark):
    song = {"artist_name": "Orb", "track_name": "Glow"}
    releases = [
        {**song, "duration_ms": duration} for duration in (0, 3000, 6000, 9001)
    ] + [{"popularity": 0}, {}]
    isrc_df = create_local_df(
        spark,
        [("t00002", "code"), ("t00004", "code")],
        schema(track_id=TEXT, isrc=TEXT),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            recording_clusters(tracks(spark, *releases), isrc_df)
        )
    ] == [
        *[("t00000", 4, False)] * 3,
        ("t00003", 1, True),
        ("t00000", 4, True),
        ("t00005", 1, True),
    ]
