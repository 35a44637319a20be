"""Tests for campaigns, redirect chains and script variants against brute-force results on synthetic data."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean
from string import ascii_letters

import pytest

from tests.support import T, image, rows, script
from threatflow.operators.variants import (
    generate_candidate_pairs,
    build_prefix_tokens,
    shingle_scripts,
)
from threatflow.queries.assets import script_variants
from threatflow.queries.blocking import campaign_clusters, domain_risk_propagation
from threatflow.queries.common import Dataset
from threatflow.queries.sms import resolve_short_links


def test_campaign_clusters_handle_long_chains_and_large_star_graphs(spark, dataset):
    rng = random.Random(5)
    domain_lists = [[f"chain{n:04}", f"chain{n + 1:04}"] for n in range(1_000)]
    domain_lists += [
        [f"star{n}" for n in range(1_000)],
        ["alone", "alone", None],
        [None],
        [],
        None,
    ]
    domain_lists += [
        [f"mixed{rng.randrange(600)}" for _ in range(1 + n % 3)] for n in range(300)
    ]
    data = dataset(
        dim_images=[
            image(str(n), 0.9, domains) for n, domains in enumerate(domain_lists)
        ]
    )

    domain_sets = [set(domains or ()) - {None} for domains in domain_lists]
    components: list[set] = []
    for domains in filter(None, domain_sets):
        overlapping = [component for component in components if component & domains]
        components = [
            component for component in components if not component & domains
        ] + [domains.union(*overlapping)]
    campaign_by_domain = {
        domain: label
        for component in components
        for label in [min(component)]
        for domain in component
    }
    domain_counts = Counter(campaign_by_domain.values())
    asset_counts = Counter(
        campaign_by_domain[min(domains)] for domains in filter(None, domain_sets)
    )
    assert rows(campaign_clusters(spark, data.folder)) == sorted(
        (domain, label, domain_counts[label], asset_counts[label], 0.9)
        for domain, label in campaign_by_domain.items()
    )


def test_risk_propagates_through_high_degree_assets_and_domains(spark, dataset):
    domain_lists = [[f"site{n}" for n in range(100)], ["apart"]]
    domain_lists += [["portal", f"site{n}"] for n in range(50, 150)]
    images = [
        image(str(n), 0.9 * (n % 40 == 2), domains)
        for n, domains in enumerate(domain_lists)
    ]
    seed_domains = set().union(*domain_lists[2::40])
    risks = {
        domain: float(domain in seed_domains)
        for domains in domain_lists
        for domain in domains
    }
    for _ in range(10):
        asset_risks = [
            (domains, fmean(map(risks.get, domains))) for domains in domain_lists
        ]
        risks = {
            domain: 0.15 * (domain in seed_domains)
            + 0.85
            * fmean(
                asset_risk for domains, asset_risk in asset_risks if domain in domains
            )
            for domain in risks
        }
    result_df = domain_risk_propagation(spark, dataset(dim_images=images).folder)
    assert dict(rows(result_df, "domain", "risk")) == pytest.approx(risks)


def test_redirects_are_resolved_without_a_hop_limit(spark, dataset):
    targets = {f"s/{n}": f"https://s/{n - 1}" for n in range(1, 300)}
    targets |= {"s/0": "https://www.End.test/x", "s/self": "s/self", "s/gone": None}
    targets |= {f"s/ring{n}": f"http://s/ring{(n + 1) % 7}" for n in range(7)}
    targets |= {"s/into": "s/ring3", "s/to-gone": "s/gone", "s/case": "S/0"}
    links = [
        {"short_link": k, "target_url": v, "checked_ts": T} for k, v in targets.items()
    ]
    folder = dataset(short_links=links).folder
    resolved = {row[0]: row[1:] for row in rows(resolve_short_links(spark, folder))}

    expected = dict.fromkeys(targets, ("loop", None, None, None))
    expected |= {
        f"s/{n}": ("resolved", n + 1, targets["s/0"], "end.test") for n in range(300)
    }
    expected |= dict.fromkeys(["s/gone", "s/to-gone"], ("dead", None, None, None))
    assert resolved == expected | {"s/case": ("resolved", 1, "S/0", "s")}


def assert_variants_match_brute_force(data):
    inline_df = data.assets().filter("is_inline AND length(asset_ref) >= 5")
    scripts = rows(inline_df, "asset_id", "asset_ref", "is_suspicious")
    shingles = {
        asset_id: {body[n : n + 5] for n in range(len(body) - 4)}
        for asset_id, body, _ in scripts
    }
    flagged_ids = [asset_id for asset_id, _, is_suspicious in scripts if is_suspicious]
    expected = {
        (asset_id, flagged_id): similarity
        for asset_id in shingles.keys() - set(flagged_ids)
        for flagged_id in flagged_ids
        for overlap in [len(shingles[asset_id] & shingles[flagged_id])]
        if (
            similarity := overlap
            / (len(shingles[asset_id]) + len(shingles[flagged_id]) - overlap)
        )
        >= 0.8
    }
    actual = rows(script_variants(data.spark, data.folder))
    for asset_id, flagged_id, similarity in actual:
        assert similarity == pytest.approx(expected[asset_id, flagged_id], abs=1e-12)
    assert len(actual) == len({asset_id for asset_id, _, _ in actual})
    assert len(actual) == len({asset_id for asset_id, _ in expected}) > 0


def test_variants_match_brute_force_near_threshold_and_in_dense_cluster(dataset):
    rng = random.Random(6)

    def random_text(length):
        return "".join(rng.choices("abcXYZ ();\n\xe9\N{PILE OF POO}", k=length))

    base_body = random_text(400)
    scored_bodies = [
        (base_body + random_text(6), 0.9 if i % 2 else None) for i in range(400)
    ]
    for pair_index in range(150):
        original = random_text(200)
        scored_bodies += [
            (original, 0.9),
            (original + random_text(44 + pair_index % 10), 0.1),
        ]
    long_body = random_text(20_000)
    scored_bodies += [
        (long_body, 0.9),
        (long_body[:5_000] + random_text(15_000), 0.1),
        ("aaaaa", 0.9),
        ("aaaaaa", 0.1),
    ]
    scripts = [
        script(body, score, [], True) for body, score in dict(scored_bodies).items()
    ]
    scripts += [script("aaaa", 0.1, [], True), script(base_body, 0.1, [], None)]
    assert_variants_match_brute_force(dataset(dim_scripts=scripts))


@pytest.mark.parametrize("size", [200, 800])
def test_candidate_pairs_are_pruned_for_scripts_just_below_threshold(dataset, size):
    rng = random.Random(size)
    base_body = rng.randbytes(300).hex()
    bodies = [
        base_body + "".join(rng.choices(ascii_letters, k=100)) for _ in range(size)
    ]
    scripts = [script(body, i % 2, [], True) for i, body in enumerate(bodies)]
    prefixes_df = build_prefix_tokens(
        shingle_scripts(dataset(dim_scripts=scripts).assets()), 0.8
    )
    join_sides = prefixes_df.filter("NOT is_flagged"), prefixes_df.filter("is_flagged")
    assert (
        generate_candidate_pairs(*join_sides, 0.8).count() < size < prefixes_df.count()
    )


def generate_templated_scripts(size):
    """Generate scripts from a template of 20 slots, each filled with one of four values.

    Every tenth script is a near-duplicate of the next one.
    """
    rng = random.Random(20)

    def random_identifier(length):
        return "".join(rng.choices(ascii_letters, k=length))

    slots = [
        (random_identifier(12), [random_identifier(8) for _ in range(4)])
        for _ in range(20)
    ]
    slot_choices = [[rng.randrange(4) for _ in slots] for _ in range(size)]
    for i in range(0, size, 10):
        changed_slots = rng.sample(range(20), rng.randint(2, 5))
        slot_choices[i] = [
            (choice + (slot in changed_slots)) % 4
            for slot, choice in enumerate(slot_choices[i + 1])
        ]
    bodies = (
        "".join(
            f"{func_name}({values[choice]});"
            for (func_name, values), choice in zip(slots, choices)
        )
        for choices in slot_choices
    )
    return [script(body, i % 2, [], True) for i, body in enumerate(bodies)]


@pytest.mark.parametrize("size", [200, 1_600])
def test_candidate_pairs_scale_linearly_for_templated_scripts(dataset, size):
    shingled_df = shingle_scripts(
        dataset(dim_scripts=generate_templated_scripts(size)).assets()
    )
    prefixes_df = build_prefix_tokens(shingled_df, 0.8)
    pairs_df = generate_candidate_pairs(
        prefixes_df.filter("NOT is_flagged"), prefixes_df.filter("is_flagged"), 0.8
    )
    assert 0 < pairs_df.count() < size
    assert prefixes_df.count() < 15 * size


def test_variants_match_brute_force_on_templated_scripts(dataset):
    assert_variants_match_brute_force(
        dataset(dim_scripts=generate_templated_scripts(600))
    )


def test_variants_match_brute_force_on_sample_data(spark, data_dir):
    assert_variants_match_brute_force(Dataset(spark, str(data_dir / "sf0.1")))
