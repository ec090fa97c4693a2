"""Tests for resolving winner names to legal entities. All firms and typos are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from bidsift.linkage import entities
from tests.builders import award, company, write_snapshot
from tests.compare import expected

OTHER_LOCATION = {"address": "9 Far Street", "org_name": "Telangana"}
CASES = {
    "usual": award(1, winner="Kovira Menal Builders Pvt Ltd"),
    "usual again": award(
        2, winner="Kovira Menal Builders Pvt Ltd", org_name="Harbour Trust"
    ),
    "noisy": award(
        3, winner="M. S. KOVIRA\xa0MÉNAL &AMP; BUILDERS (P) LTD", **OTHER_LOCATION
    ),
    "slip at the address": award(4, winner="Kovira Menla Builders", org_name="Assam"),
    "slip with the buyer": award(
        5, winner="Kovira Menal Buildrs", address="NA", org_name="Harbour Trust"
    ),
    "slip of a stranger": award(
        6, winner="Kovixa Menal Builders", address="7 Other Lane", org_name="Goa"
    ),
    "registered": award(7, winner="Tazumi Rofel Pumps"),
    "registered lookalike": award(8, winner="Tazumi Rofal Pumps"),
    "between lookalikes": award(9, winner="Tazumi Rofil Pumps"),
    "joint": award(
        10,
        winner="Kovira Menal Builders, LLP, M/s Tazumi Rofel Pumps; Belo Dux",
        value="1000",
    ),
    "one firm with a comma": award(11, winner="Sharma, Gupta & Co"),
    "named twice": award(12, winner="Belo Dux Ltd, M/s Belo Dux"),
    "other script": award(13, winner="M/s जल निगम"),
    "placeholder": award(14, winner="N.A."),
}
SIMILAR_NAMES = {
    "Rajesh Kumar": "1 East Lane",
    "Rakesh Kumar": "2 West Lane",
    "Ramesh Kumar": "3 North Lane",
    "Rajesh Kumari": "NA",
    "A K Construction": "4 Family Yard",
    "S K Construction": "4 Family Yard",
}
VENDOR_LIST_CASES = {
    "Sharma Builders, New Delhi": ["Sharma Builders"],
    "M/s Alpha Infra Ltd and M/s Beta Works Ltd": [
        "M/s Alpha Infra Ltd",
        "M/s Beta Works Ltd",
    ],
    "Alpha Infra Ltd - Beta Works Ltd (JV)": ["Alpha Infra Ltd", "Beta Works Ltd"],
    "Zentrovia, Alpha Infra Ltd": ["Alpha Infra Ltd", "Zentrovia"],
    "Alpha Infra Ltd, Pune; Belo Dux": ["Alpha Infra Ltd", "Belo Dux"],
    "M/s Lorsan and Tibro Ltd": ["M/s Lorsan and Tibro Ltd"],
    "M/s Verma, Bose and Company": ["M/s Verma, Bose and Company"],
    "Kumar, Suresh": ["Kumar, Suresh"],
}
CASES |= {
    name: award(award_id, winner=name, address=SIMILAR_NAMES.get(name, "NA"))
    for award_id, name in enumerate([*SIMILAR_NAMES, *VENDOR_LIST_CASES], 20)
}
REGISTER = [
    company("U1", "TAZUMI ROFEL PUMPS LIMITED"),
    company("U1", "TAZUMI ROFEL PUMPS LIMITED"),
    company("U2", "TAZUMI ROFAL PUMPS LLP"),
    company("U3", "BELO DUX LTD"),
    company("U4", "BELO DUX LLP"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("firms"),
        awards=list(CASES.values()),
        companies=REGISTER,
    )


@pytest.fixture(scope="module")
def winners(spark, source) -> dict[str, list]:
    rows = entities.vendor_entity_resolution(spark, source).collect()
    return {
        case: [row for row in rows if row.internal_id == record.listing["internal_id"]]
        for case, record in CASES.items()
    }


def test_name_variants_and_typos_with_evidence_resolve_to_one_entity(winners):
    cases = ["usual", "noisy", "slip at the address", "slip with the buyer"]
    assert {winners[case][0].entity_name for case in cases} == {
        "Kovira Menal Builders Pvt Ltd"
    }
    evidence = [winners[case][0].evidence for case in cases]
    assert evidence == [None, None, "two_edits, same_address", "one_edit, same_buyer"]


def test_name_similarity_alone_does_not_merge_entities(winners):
    assert winners["slip of a stranger"][0].entity_id != winners["usual"][0].entity_id


def test_similarly_named_firms_with_same_buyer_are_not_merged(winners):
    assert len({winners[name][0].entity_id for name in SIMILAR_NAMES}) == len(
        SIMILAR_NAMES
    )


def test_splitting_winner_text_into_firms_requires_evidence(winners):
    assert {
        text: sorted(row.firm_name for row in winners[text])
        for text in VENDOR_LIST_CASES
    } == VENDOR_LIST_CASES


def test_registered_companies_are_not_merged_transitively(winners):
    cins = [
        winners[case][0].cin
        for case in ("registered", "registered lookalike", "between lookalikes")
    ]
    assert cins == ["U1", "U2", "U1"]


def test_joint_award_value_is_split_without_rounding_loss(winners):
    value_shares = {row.entity_id: row.value_share_inr for row in winners["joint"]}
    entity_ids = [
        winners[case][0].entity_id for case in ("usual", "registered", "named twice")
    ]
    assert value_shares == dict(
        zip(entity_ids, map(Decimal, ("333.34", "333.33", "333.33")))
    )


def test_single_firm_names_are_not_split(winners):
    for case in ("one firm with a comma", "named twice", "other script"):
        assert [(row.n_entities, row.award_share) for row in winners[case]] == [
            (1, 1.0)
        ]
    assert winners["named twice"][0].cin is None
    assert winners["placeholder"] == []


def test_totals_per_entity(spark, source):
    (totals,) = (
        entities.entity_totals(spark, source)
        .where("entity_name = 'Kovira Menal Builders Pvt Ltd'")
        .collect()
    )
    assert totals[3:] == (6, 1, Decimal("2500333.34"), 4)


def test_shares_sum_to_award_totals_on_edge_case_rows(spark, odd_dir):
    share_totals = defaultdict(float)
    value_totals = defaultdict(Decimal)
    for row in entities.vendor_entity_resolution(spark, odd_dir).collect():
        share_totals[row.internal_id] += row.award_share
        value_totals[row.internal_id] += row.value_share_inr or 0
    disclosed_values = {
        row["internal_id"]: row["disclosed"] or 0
        for row in expected(odd_dir).rows("counted_awards")
    }
    assert set(share_totals.values()) == {1.0}
    assert value_totals.items() <= disclosed_values.items()


def test_pairwise_precision_and_recall_on_noisy_names(spark, tmp_path):
    rng = random.Random(11)

    def generate_word():
        return "".join(
            rng.choice("bdgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def add_noise(name):
        pos = rng.randrange(len(name))
        misspelled = (
            name[:pos] + rng.choice(["", "x", "h"]) + name[pos + rng.randint(0, 1) :]
        )
        choices = (
            ["", "M/s ", "Messrs "],
            [name, name, name.upper(), misspelled],
            ["", " Ltd"],
        )
        return "".join(map(rng.choice, choices))

    firm_names = [
        f"{generate_word()} {generate_word()} {rng.choice(['Builders', 'Traders'])}"
        for _ in range(150)
    ]
    true_labels = {
        award_id: award_id % len(firm_names) for award_id in range(6 * len(firm_names))
    }
    awards = [
        award(
            award_id,
            winner=add_noise(firm_names[firm_id]),
            address=rng.choice([f"{firm_id} Fort Lane"] * 4 + [""]),
            org_name=f"Board {firm_id % 20}",
        )
        for award_id, firm_id in true_labels.items()
    ]
    # Hard negatives: distinct firms one edit away from the first 60, with the same small buyer but a different address.
    for firm_id, name in enumerate(firm_names[:60]):
        true_labels[-1 - firm_id] = -1 - firm_id
        location = {
            "address": f"{firm_id} Hill Road",
            "org_name": f"Board {firm_id % 20}",
        }
        awards.append(award(-1 - firm_id, winner=f"Y{name[1:]}", **location))
    resolved_df = entities.vendor_entity_resolution(
        spark, write_snapshot(tmp_path, awards=awards)
    )
    predicted_labels = dict(resolved_df.select("internal_id", "entity_id").collect())

    def get_matched_pairs(labels):
        return {
            (a, b) for a, b in combinations(sorted(labels), 2) if labels[a] == labels[b]
        }

    assert get_matched_pairs(predicted_labels) <= get_matched_pairs(true_labels)
    assert len(get_matched_pairs(predicted_labels)) >= 0.98 * len(
        get_matched_pairs(true_labels)
    )
