"""Check patent families and company groups against connected components computed by merging overlapping sets."""

import random
import re
from collections import defaultdict
from itertools import pairwise

from feedlake.analytics.applicants import applicant_name_groups
from feedlake.analytics.patents import patent_families
from feedlake.operators.components import connected_components
from tests.support import line_by_line as model
from tests.support.compare import assert_same_rows, select


def _group_by_key(pairs) -> dict:
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return values_by_key


def _merge_overlapping_sets(sets) -> set[frozenset]:
    group_by_member = {}
    for members in sets:
        group = frozenset().union(
            *(group_by_member.get(member, {member}) for member in members)
        )
        group_by_member.update(dict.fromkeys(group, group))
    return set(group_by_member.values())


def test_contraction_alone_finds_components_of_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(10_000), 400)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[150], node) for node in nodes[151:390]),
        (nodes[398], nodes[399]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), finishing_edges=0
    ).collect()
    assert set(
        map(
            frozenset,
            _group_by_key((row.component, row.node) for row in actual).values(),
        )
    ) == _merge_overlapping_sets(edges)


def test_patent_families(spark, data_dir):
    rows = [
        (row["application_number"], patent, row["patent_expiry_date"])
        for row in select(data_dir, "FROM patents")
        if (patent := row["patent_number"].removesuffix("*PED"))
    ]
    listings = _group_by_key(
        (application, (patent, expiry)) for application, patent, expiry in rows
    )
    expected = []
    for family in _merge_overlapping_sets(
        _group_by_key((patent, application) for application, patent, _ in rows).values()
    ):
        patents, expiries = zip(
            *(listing for application in family for listing in listings[application])
        )
        family_stats = {
            "family_id": min(family),
            "family_applications": len(family),
            "family_patents": len(set(patents)),
            "family_last_expiry": max(filter(None, expiries), default=None),
        }
        expected += [
            {"application_number": application, **family_stats}
            for application in family
        ]
    assert_same_rows(patent_families(spark, data_dir), expected)


def _normalise_name(name: str | None) -> str:
    return re.sub(f"[{model.WHITE_SPACE}]+", " ", (name or "").upper())


def test_applicant_name_groups(spark, data_dir):
    rows = select(data_dir, "FROM products WHERE applicant_short <> ''")
    names = [
        (
            _normalise_name(row["applicant_full_name"]),
            _normalise_name(row["applicant_short"]),
        )
        for row in rows
    ]
    products_by_applicant = _group_by_key(
        (name, (row["application_number"], row["product_number"]))
        for (_, name), row in zip(names, rows)
    )
    applicants_by_full_name = _group_by_key(
        (full_name or (name,), name) for full_name, name in names
    )
    expected = [
        {
            "applicant": applicant,
            "company": min(
                company, key=lambda name: (-len(products_by_applicant[name]), name)
            ),
            "company_names": len(company),
            "company_products": len(
                set().union(*map(products_by_applicant.get, company))
            ),
        }
        for company in _merge_overlapping_sets(applicants_by_full_name.values())
        for applicant in company
    ]
    assert_same_rows(applicant_name_groups(spark, data_dir), expected)
