"""Tests that reposts and anomalies injected into realistic listings are detected.

The injected listings and their misspellings are synthetic.
"""

import random
from collections import Counter

import pyarrow.parquet as pq

from starprep.limits import GROUP_ROWS
from starprep.plans.anomalies import score_suspect_listings
from starprep.plans.reposts import match_reworded_reposts
from tests.datasets import ALIASES, write_data_dir
from tests.support import settings, stage_totals

APARTMENT = {
    "titre": "Bel appartement",
    "ville": "Rabat",
    "quartier": "Hay Riad",
    "type_bien": "Appartement",
    "transaction": "Vente",
    "prix": 1_000_000.0,
    "surface": 100.0,
    "nb_chambres": 3.0,
    "nb_salles_bain": 2.0,
    "etage": 4.0,
    "annee_construction": 2010.0,
}


def get_cluster_ids(session, base_dir, listings: list[dict]) -> dict[str, str]:
    data_dir = write_data_dir(
        base_dir, {"annonces_staged": listings, "ville_aliases": ALIASES}
    )
    results = match_reworded_reposts(session, data_dir).collect()
    assert len(results) == len(listings)
    return {row.annonce_id: row.cluster_id for row in results}


def test_matches_listing_variants_but_not_distinct_properties(session, tmp_path):
    variants = {
        "a": {},
        "reworded": {"titre": "شقة", "prix": 930_000.0},
        "misspelt": {"ville": " RABBAT", "quartier": "hay-riyad", "type_bien": None},
        "gaps": {"quartier": None, "etage": None},
        "mistyped price": {"prix": 10_000_000.0},
        "numbered": {"titre": "Appartement réf. 45795"},
        "numbered only": {
            "titre": "RÉF 45795",
            "quartier": None,
            "annee_construction": None,
        },
        "remeasured": {"surface": 102.0},
        "drifted": {"surface": 98.0, "prix": 1_005_000.0},
    }
    distinct = {
        "other city": {"ville": "Fes"},
        "other year": {"annee_construction": 1980.0},
        "larger": {"surface": 140.0},
        "dearer": {"titre": "Appartement de standing", "prix": 2_000_000.0},
        "rented": {"transaction": "Location"},
        "blank": dict.fromkeys(APARTMENT),
        "blank too": dict.fromkeys(APARTMENT),
    }
    listings = [
        {"annonce_id": key, **APARTMENT, **overrides}
        for key, overrides in (variants | distinct).items()
    ]
    expected = dict.fromkeys(variants, "a") | {key: key for key in distinct}
    assert get_cluster_ids(session, tmp_path, listings) == expected


def test_many_near_duplicates_form_one_cluster(spark, tmp_path):
    listings = [
        {"annonce_id": f"{n:05d}", **APARTMENT, "prix": 1e6 + n % 700}
        for n in range(3000)
    ]
    assert set(get_cluster_ids(spark, tmp_path, listings).values()) == {"00000"}


def test_shuffle_volume_scales_with_listings_not_comparisons(spark, tmp_path):
    listings = [
        {
            "annonce_id": str(n),
            **APARTMENT,
            "etage": float(n),
            "prix": 1e6 + n,
            "surface": 50.0 + n,
        }
        for n in range(3000)
    ]
    with stage_totals(spark) as metrics:
        clusters = get_cluster_ids(spark, tmp_path, listings)
    assert clusters == {listing_id: listing_id for listing_id in clusters}
    assert metrics["shuffled"] < 8 * len(listings)


def test_oversized_blocks_produce_same_clusters(spark, small_data, tmp_path):
    listings = pq.read_table(f"{small_data}/annonces_staged.parquet").to_pylist()
    listings += [
        {"annonce_id": f"crowd {n}", **APARTMENT, "prix": 1e6 * 1.05**n}
        for n in range(90)
    ]
    with settings(spark, {GROUP_ROWS.setting: 80}):
        low_limit_clusters = get_cluster_ids(spark, tmp_path / "crowded", listings)
    assert low_limit_clusters == get_cluster_ids(spark, tmp_path / "roomy", listings)


def test_injected_reposts_are_matched_with_few_false_positives(
    spark, medium_data, tmp_path
):
    rng = random.Random(1)
    staged = pq.read_table(f"{medium_data}/annonces_staged.parquet").to_pylist()
    # Deduplicate on property attributes so existing reposts do not count as false positives.
    dedup_columns = ("type_bien", "surface", "annee_construction")
    complete = [row for row in staged if None not in row.values() and row["prix"] > 1]
    rows_by_key = {
        tuple(str(row[name]).lower() for name in dedup_columns): row for row in complete
    }
    originals = list(rows_by_key.values())

    def make_repost(row: dict) -> dict:
        edits = rng.choice(
            [
                {"prix": round(row["prix"] * rng.uniform(0.92, 1.05))},
                {"surface": row["surface"] * rng.uniform(0.99, 1.01)},
                {
                    "ville": row["ville"].strip() + "e",
                    "quartier": row["quartier"].upper() + "e",
                },
                {
                    rng.choice(
                        ["quartier", "etage", "annee_construction", "nb_chambres"]
                    ): None
                },
            ]
        )
        return {
            **row,
            "annonce_id": "R" + row["annonce_id"],
            "titre": "Nouvelle annonce",
            **edits,
        }

    reposts = [make_repost(row) for row in rng.sample(originals, 400)]
    clusters = get_cluster_ids(spark, tmp_path, originals + reposts)
    true_positives = sum(
        clusters[row["annonce_id"]] == clusters[row["annonce_id"][1:]]
        for row in reposts
    )
    false_positives = len(originals) - len(
        {clusters[row["annonce_id"]] for row in originals}
    )
    assert true_positives >= 0.9 * len(reposts)
    assert false_positives <= 0.05 * true_positives


REPOSTS = {
    "cheaper": lambda row: {"prix": round(0.95 * row["prix"])},
    "cheaper without district": lambda row: {
        "prix": round(0.95 * row["prix"]),
        "quartier": None,
    },
    "cheaper and larger": lambda row: {
        "prix": 0.97 * row["prix"],
        "surface": row["surface"] + 1,
    },
    "without area": lambda row: {"surface": None},
    "without city": lambda row: {"ville": None},
    "without district and year": lambda row: {
        "quartier": None,
        "annee_construction": None,
    },
}


def repost_of(row: dict, kind: str) -> dict:
    return {
        **row,
        "annonce_id": f"{kind}/{row['annonce_id']}",
        "titre": kind,
        **REPOSTS[kind](row),
    }


def test_unrelated_listings_do_not_split_clusters(spark, tmp_path):
    originals = [
        {"annonce_id": str(n), **APARTMENT, "etage": float(n)}
        for n in range(len(REPOSTS))
    ]
    reposts = list(map(repost_of, originals, REPOSTS))
    unrelated = [
        {**row, "annonce_id": f"{row['annonce_id']}+{n}"}
        | {"surface": 200 * 1.04**n, "prix": 3e6 * 1.04**n}
        for row in originals
        for n in range(80)
    ]
    clusters = get_cluster_ids(spark, tmp_path, originals + reposts + unrelated)
    assert clusters == {
        listing_id: listing_id.rpartition("/")[2] for listing_id in clusters
    }


def test_every_repost_kind_is_matched_in_full_table(spark, medium_data, tmp_path):
    staged = pq.read_table(f"{medium_data}/annonces_staged.parquet").to_pylist()
    complete = [row for row in staged if None not in row.values() and row["prix"] > 1]
    rng = random.Random(2)
    reposts = [
        repost_of(row, kind) for kind in REPOSTS for row in rng.sample(complete, 100)
    ]
    # Hard negatives: copies of existing listings with another build year and a 20% higher price.
    negatives = [
        {
            **row,
            "annonce_id": f"stranger {n}",
            "titre": "Autre bien",
            "prix": 1.2 * row["prix"],
        }
        | {"annee_construction": row["annee_construction"] - 1}
        for n, row in enumerate(rng.sample(complete, 500))
    ]
    clusters = get_cluster_ids(spark, tmp_path, staged + reposts + negatives)
    id_parts = [row["annonce_id"].partition("/") for row in reposts]
    true_positives = Counter(
        kind for kind, _, key in id_parts if clusters[f"{kind}/{key}"] == clusters[key]
    )
    assert all(true_positives[kind] >= 95 for kind in REPOSTS), true_positives
    staged_clusters = {clusters[row["annonce_id"]] for row in staged}
    assert sum(
        clusters[row["annonce_id"]] in staged_clusters for row in negatives
    ) <= 0.03 * len(negatives)


def test_injected_anomalies_are_ranked_and_flagged_with_reason(
    spark, medium_data, tmp_path
):
    listings = pq.read_table(f"{medium_data}/annonces_clean.parquet").to_pylist()
    base = {
        "ville": "Casablanca",
        "type_bien": "Appartement",
        "transaction": "Vente",
        "etage": 2,
    }
    base |= {"prix": 1_100_000, "surface": 80.0, "nb_chambres": 2, "nb_salles_bain": 1}
    anomalies = {
        "unit_price_low": {"prix": 6_000},
        "unit_price_high": {"prix": 11_000_000},
        "bedrooms_high": {"nb_chambres": 10},
        "bathrooms_high": {"nb_salles_bain": 6},
        "floor_high": {"etage": 40},
    }
    injected = [
        {"annonce_id": key, **base, **overrides}
        for key, overrides in {"sound": {}, **anomalies}.items()
    ]
    data_dir = write_data_dir(tmp_path, {"annonces_clean": listings + injected})
    scores = {
        row.annonce_id: row for row in score_suspect_listings(spark, data_dir).collect()
    }

    ranked = sorted(scores.values(), key=lambda row: (-row.score, row.annonce_id))
    assert [row.suspect_rank for row in ranked] == list(
        range(1, len(listings + injected) + 1)
    )
    assert all(scores[key].suspect and scores[key].reason == key for key in anomalies)
    assert not scores["sound"].suspect
    assert sum(row.suspect for row in ranked) < 0.05 * len(ranked)


def test_edge_case_and_empty_inputs_return_one_row_per_listing(
    spark, awkward_data, empty_data
):
    scores_df = score_suspect_listings(spark, awkward_data)
    assert scores_df.filter("score BETWEEN 0 AND 1e300").count() == 400
    assert match_reworded_reposts(spark, awkward_data).count() == 260
    assert score_suspect_listings(spark, empty_data).isEmpty()
    assert match_reworded_reposts(spark, empty_data).isEmpty()
